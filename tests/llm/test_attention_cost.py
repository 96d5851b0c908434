"""Performance tests for the attention network: contiguous matmul operands and buffer reuse."""

import tracemalloc

import numpy as np
import pytest

from shelfrank.llm.attention import WINDOW, AttentionNetwork, Weights


def test_matmul_right_operands_are_contiguous():
    contiguous_flags = []

    class SpyArray(np.ndarray):
        def __matmul__(self, right):
            contiguous_flags.append(right.flags.c_contiguous)
            return super().__matmul__(right)

    weights = Weights.initial(50)
    prior = np.full(50, 1 / 50)
    windows = np.random.default_rng(0).integers(0, 50, (8, WINDOW))
    gradient = AttentionNetwork(
        Weights(*(param.view(SpyArray) for param in weights)), prior
    ).gradient(windows)
    assert contiguous_flags and all(contiguous_flags)
    assert np.array_equal(
        gradient.flat(), AttentionNetwork(weights, prior).gradient(windows).flat()
    )


def test_matmul_right_operands_are_contiguous_with_output_buffers(monkeypatch):
    right_operands, original_matmul = [], np.matmul
    monkeypatch.setattr(
        np,
        "matmul",
        lambda left, right, out: right_operands.append(right)
        or original_matmul(left, right, out),
    )
    AttentionNetwork(Weights.initial(50), np.full(50, 1 / 50)).gradient(
        np.random.default_rng(0).integers(0, 50, (8, WINDOW))
    )
    assert right_operands and all(right.flags.c_contiguous for right in right_operands)


@pytest.mark.parametrize(
    "step", [AttentionNetwork.probabilities, AttentionNetwork.gradient]
)
def test_buffers_are_reused_across_batches(step):
    network = AttentionNetwork(Weights.initial(50), np.full(50, 1 / 50))
    first_batch, second_batch = np.random.default_rng(0).integers(
        0, 50, (2, 256, WINDOW)
    )
    step(network, first_batch)
    tracemalloc.start()
    try:
        step(network, second_batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2**20


def test_refreshed_network_matches_new_network():
    weights = Weights.initial(50)
    prior = np.full(50, 1 / 50)
    rng = np.random.default_rng(0)
    reused_network = AttentionNetwork(weights, prior)
    for batch_size in (256, 256, 7, 7, 100):
        windows = rng.integers(0, 50, (batch_size, WINDOW))
        new_network = AttentionNetwork(weights, prior)
        gradient = reused_network.gradient(windows)
        assert np.array_equal(
            reused_network.probabilities(windows), new_network.probabilities(windows)
        )
        assert np.array_equal(gradient.flat(), new_network.gradient(windows).flat())
        for param, param_grad in zip(weights, gradient):
            param += 0.01 * np.sign(param_grad)
        reused_network.refresh()


def test_out_of_vocabulary_token_raises_index_error():
    with pytest.raises(IndexError):
        AttentionNetwork(Weights.initial(50), np.full(50, 1 / 50)).probabilities(
            np.full((1, WINDOW), 50)
        )
