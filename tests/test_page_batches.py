"""Jobs send pages to Python workers in small Arrow batches in any Spark session. All pages are synthetic."""

import uuid

import pytest

from shelfrank.functions import extractors
from shelfrank.plans.crawl import retry_frontier, spec_extract
from shelfrank.plans.ranking import rebuild_ranking_from_pages
from shelfrank.plans.refresh import refresh_listing, refresh_specs, widen_spec_table
from shelfrank.plans.steps.extraction import clean_prices, clean_spec_text
from shelfrank.plans.streams import stream_detail_followup
from shelfrank.session import ARROW_BATCH_BYTES
from shelfrank.sources.schemas import INPUT_SCHEMAS
from tests.support import read_table, write_tables

PADDING = 2**20
JOBS = [
    stream_detail_followup,
    rebuild_ranking_from_pages,
    refresh_specs,
    refresh_listing,
    spec_extract,
    clean_prices,
    clean_spec_text,
    retry_frontier,
    widen_spec_table,
]


@pytest.fixture(scope="module")
def long_pages(input_folder, tmp_path_factory):
    """Write tables with repeated, padded fetches of a detail page and of a listing page from the latest crawl."""
    tables = {
        name: list(map(vars, read_table(input_folder("awkward"), name)))
        for name in INPUT_SCHEMAS
    }
    for fetches in (tables["listing_pages"], tables["detail_pages"]):
        page = max(
            (fetch for fetch in fetches if fetch["html"]),
            key=lambda fetch: fetch.get("crawl_ts", 0),
        )
        fetches += [
            page | {"fetch_id": 10**9 + number, "html": page["html"] + " " * PADDING}
            for number in range(40)
        ]
    return write_tables(tmp_path_factory.mktemp("long_pages"), **tables)


@pytest.fixture
def second_session(spark):
    """Yield a session other than the active one, with no Arrow batch size configured."""
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    yield session
    # Restore the active session: creating a DataFrame from local rows activates its session.
    spark.createDataFrame([], "id INT")


@pytest.fixture
def batch_sizes(monkeypatch, tmp_path):
    """Return a function that lists the size in bytes of each page batch sent to the workers so far."""
    arrow_udf = extractors.F.arrow_udf

    def recording_udf(func, return_type):
        def record_batch_size(*columns):
            (tmp_path / uuid.uuid4().hex).write_text(str(columns[0].nbytes))
            return func(*columns)

        return arrow_udf(record_batch_size, return_type)

    monkeypatch.setattr(extractors.F, "arrow_udf", recording_udf)
    return lambda: [int(path.read_text()) for path in tmp_path.iterdir()]


@pytest.mark.parametrize("job", JOBS)
def test_job_limits_arrow_batch_size_in_second_session(
    second_session, long_pages, batch_sizes, job
):
    assert job(second_session, long_pages).collect()
    assert PADDING < max(batch_sizes()) < ARROW_BATCH_BYTES + 2 * PADDING
