"""Tests for the command-line interface."""

import json

import pytest

from shelfrank.cli import get_jobs, main
from shelfrank.sources.workspace import Workspace
from tests.support import assert_table, stated, compute_reference_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert get_jobs().keys() <= set(capsys.readouterr().out.split())


def test_ranking_accepts_price_basis_weights_and_filters(
    spark, awkward_tables, tmp_path
):
    config_path = tmp_path / "buyer.json"
    config_path.write_text(
        json.dumps(
            {
                "rules": [{"feature": "chosen_price", "kind": "linear", "weight": 1}],
                "filters": {"res_from": 9000},
            }
        )
    )
    options = "--price-basis price --weight chosen_price=-1 --filter res_from= --filter brand_is=Dell".split()
    main(
        [
            "rank_catalog",
            "--input",
            awkward_tables,
            "--output",
            str(tmp_path),
            "--preferences",
            str(config_path),
            *options,
        ]
    )
    actual = sorted(
        Workspace(spark, awkward_tables, tmp_path).table("ranking").read().collect()
    )
    expected = [
        row
        for row in compute_reference_rows(awkward_tables, "clean_catalog")
        if row.brand == "Dell" and row.price is not None
    ]
    assert [(row.price, row.product_id) for row in actual] == sorted(
        (row.price, row.product_id) for row in expected
    )


def test_save_as_writes_report_to_table(spark, awkward_tables, tmp_path):
    main(
        [
            "price_index",
            "--input",
            awkward_tables,
            "--output",
            str(tmp_path),
            "--save-as",
            "index",
        ]
    )
    assert_table(
        Workspace(spark, awkward_tables, tmp_path).table("index").read(),
        stated(awkward_tables, "price_index"),
    )


@pytest.mark.parametrize(
    "option",
    [
        "--weight=battery=1",
        "--weight=cores=much",
        "--filter=colour=red",
        "--filter=res_from=wide",
    ],
)
def test_invalid_option_exits_with_usage_error(option):
    with pytest.raises(SystemExit, match="2"):
        main(["rank_catalog", "--input", "unused", option])
