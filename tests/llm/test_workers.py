"""Executors keep one worker per Python operator in a task, so these stages must use at most one per task."""

import pytest

import corpus_pipeline
from tests.llm.corpus import create_dataframe, generate_text


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_copies, corpus_pipeline.redact_personal_data]
)
def test_python_operators_are_not_chained_within_a_task(
    spark, monkeypatch, plan, stage
):
    docs_df = create_dataframe(spark, [(i, generate_text(i, 50)) for i in range(3)])
    input_plans = []
    map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_plans.append(plan(df).partition("Exchange")[0])
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    assert stage(spark, docs_df, "").count() == 3
    assert input_plans and "Arrow" not in "".join(input_plans)
