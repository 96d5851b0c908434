"""Tests for ranking from CSV files on disk. The malformed records are synthetic."""

from pathlib import Path

import pytest

from shelfrank.plans.csv_folders import (
    adopt_cache_folder,
    export_csv_folder,
    rank_from_csv_folder,
)
from shelfrank.preferences import Filters, Preferences, Rule
from shelfrank.sources.csv_folder import read_table as read_csv_table
from shelfrank.sources.csv_folder import write_backups
from shelfrank.sources.schemas import (
    INPUT_SCHEMAS,
    SPEC_LABELS,
    SchemaError,
    create_small_dataframe,
)
from shelfrank.sources.workspace import Workspace
from tests import by_hand
from tests.support import assert_rows, read_table, compute_reference_rows, write_tables


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.mark.also_on_sample
def test_csv_export_ranking_matches_source_tables_with_backups_as_history(
    spark, tables, tmp_path
):
    normalized_tables = {
        name: [
            [None if value == "" else value for value in vars(row).values()]
            for row in read_table(tables, name)
        ]
        for name in ("current_listing", "spec_sheets", "cpu_scores", "gpu_scores")
    }
    valid_tables = {
        name: [row for row in rows if row[0]]
        for name, rows in normalized_tables.items()
    }
    history = [
        (n, row[2], "u", None, row[5], n, None)
        for n, row in enumerate(by_hand.parse_backup_rows(tables))
    ]
    reference_dir = write_tables(
        tmp_path,
        **dict.fromkeys(INPUT_SCHEMAS, ())
        | valid_tables
        | {"listing_history": history},
    )
    scores = {
        row.product_id: (row.total, row.score)
        for row in compute_reference_rows(reference_dir, "score_catalog")
    }
    positions = {
        row.product_id: row.position
        for row in compute_reference_rows(reference_dir, "rank_catalog")
    }
    expected = [
        (
            product := row.product_id,
            row.price,
            row.price_min,
            *scores.get(product, [None] * 2),
            positions.get(product),
        )
        for row in compute_reference_rows(reference_dir, "historical_min_price")
    ]
    assert_rows(
        rank_from_csv_folder(spark, export_csv_folder(Workspace(spark, tables))),
        expected,
    )


def test_reads_raw_site_headers_and_quarantines_malformed_records(spark, tmp_path):
    labels = [
        label.replace("_", " ").title() for label in reversed(SPEC_LABELS.values())
    ]
    files = {
        "current_listing.csv": ',url,image_url,prix\r\np1,"a,b",,900.5\r\np2,u,,nan\r\np3,u\r\n,u,,1\r\np4,u,,1,2\r\n',
        "spec_sheets.csv": f",Couleur,{','.join(labels)}\np1,Gris{',' * len(labels)}Dell\n",
        "cpu_scores.csv": ",cpu_benchmark\n",
        "gpu_scores.csv/part-1.csv": ",gpu_benchmark\n",
        "old/2017/listing_7.csv": ",url,prix\np1,u,50\np1\n",
        "old/specs_7.csv": ",url,prix\np1,u,1\n",
    }
    preferences = Preferences(
        rules=[Rule("brand", "one_of", 2, terms=["Dell"])], filters=Filters()
    )
    ranked_df = rank_from_csv_folder(
        spark, write_files(tmp_path / "in", files), tmp_path / "out", preferences
    )
    assert_rows(
        ranked_df,
        [("p1", 900.5, 50.0, 2.0, None, 1), ("p2", None, None, None, None, None)],
    )
    quarantined_rows = (
        Workspace(spark, tmp_path, tmp_path / "out")
        .table("csv_quarantine")
        .read()
        .collect()
    )
    assert sorted(
        (Path(row.file_path).name, row.record.strip(), row.reason)
        for row in quarantined_rows
    ) == [
        ("current_listing.csv", ",u,,1", "no_id"),
        ("current_listing.csv", "p3,u", "wrong_field_count"),
        ("current_listing.csv", "p4,u,,1,2", "wrong_field_count"),
        ("listing_7.csv", "p1", "too_few_fields"),
    ]


def test_ranks_cache_with_custom_filenames_extra_column_and_formula_filter(
    spark, tmp_path
):
    files = {
        "prix [x].csv": ",url,image_url,prix\np1,u,,1\np1,u,,900\np2,u,,500\np3,u,,400\np4,u,,\np5,u,,450\n",
        "all.csv": ',Processeur,Autonomie (max.),Poids,poids\np1,i7,12 h,,\np2,i7,"7 h\n30",1 kg,\np3,,9 h,,\n',
        "c.csv": ",processeur,cpu_benchmark\n0,i7,812.0\n1,,5.0\n",
        "g.csv": ",puce_graphique_dédiée,gpu_benchmark\n",
        "backup/prix [x]_7.csv": ",url,prix\np1,u,50\n",
        "backup/prix [x]_old.csv": ",url,prix\np1,u,2\n",
        "backup/listing_7.csv": ",url,prix\np1,u,3\n",
    }
    rules = [
        Rule("hours", "linear", 1, label="autonomie_max"),
        Rule("pen", "one_of", 1, terms=["oui"], label="stylet"),
    ]
    preferences = Preferences(
        rules=rules,
        filters=Filters(formulas=["cpu_benchmark / price > 1 or price > mean(price)"]),
    )
    folder = write_files(tmp_path / "my cache", files)
    names = ("prix [x].csv", "all.csv", "c.csv", "g.csv", "prix [x]")
    ranked_df = adopt_cache_folder(
        spark, folder, tmp_path / "out", preferences, *names, shown_labels=["poids"]
    )
    expected = [
        ("p1", 900.0, 50.0, None, 12.0, 1.0, 1),
        ("p2", 500.0, None, "1 kg", 7.0, 7 / 12, 2),
        ("p3", 400.0, None, None, 9.0, 0.75, None),
        ("p5", 450.0, None, None, 0.0, 0.0, None),
    ]
    assert_rows(ranked_df, expected)
    get_table = Workspace(spark, folder, tmp_path / "out").table
    assert_rows(get_table("absent_columns").read(), [("rule", "pen", "stylet")])
    assert_rows(
        get_table("csv_ranking_points").read().select("position", "pts_hours"),
        [(1, 12.0), (2, 7.0)],
    )
    skipped = [
        (Path(row.file_path).name, row.reason)
        for row in get_table("skipped_backups").read().collect()
    ]
    assert_rows(
        skipped,
        [("prix [x]_old.csv", "no_time_in_name"), ("listing_7.csv", "other_prefix")],
    )
    files_after_run = {
        str(path.relative_to(folder)): path.read_text()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
    assert files_after_run == files


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({"cpu_scores.csv": ",speed\na,1\n"}, "lacks cpu_benchmark"),
        ({"cpu_scores.csv": "a,1\n"}, "unnamed column"),
        (
            {
                "cpu_scores.csv/1.csv": ",cpu_benchmark,x\n",
                "cpu_scores.csv/2.csv": ",x,cpu_benchmark\n",
            },
            "differs",
        ),
    ],
)
def test_invalid_header_raises_descriptive_schema_error(
    spark, tmp_path, files, complaint
):
    with pytest.raises(SchemaError, match=complaint):
        read_csv_table(spark, write_files(tmp_path, files), "cpu_scores")


def test_write_backups_preserves_filenames_and_prevents_path_traversal(spark, tmp_path):
    paths = [
        "a/listing_1.csv",
        "../listing_1.csv",
        "/a/listing_1.csv",
        "_old/listing_1.csv",
        "listing_1.csv",
    ]
    write_backups(
        create_small_dataframe(
            spark, [(path, path) for path in paths], INPUT_SCHEMAS["backup_files"]
        ),
        str(tmp_path / "data"),
    )
    assert sorted(
        file.read_text() for file in (tmp_path / "data").rglob("listing_1.csv")
    ) == sorted(paths)
