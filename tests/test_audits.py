import pytest
from comparing import same_as_sql

from ordergate.operators import audits
from ordergate.plans import jobs


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.duplicate_deliveries, audits.DUPLICATE_DELIVERIES_SQL),
    (jobs.repeated_documents, audits.REPEATED_DOCUMENTS_SQL),
    (jobs.load_log_replays, audits.LOAD_LOG_REPLAYS_SQL),
    (jobs.order_resends, audits.ORDER_RESENDS_SQL),
])
def test_audits_match_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    same_as_sql(job(spark, folder), folder, sql)


def test_duplicate_deliveries_need_same_order(spark):
    # Made-up files: g repeats f; h holds f's documents in another order.
    rows = [("f", 0, "2026-07-01 00:00:00", "a"), ("f", 1, "2026-07-01 00:00:00", "b"),
            ("g", 0, "2026-07-02 00:00:00", "a"), ("g", 1, "2026-07-02 00:00:00", "b"),
            ("h", 0, "2026-07-03 00:00:00", "b"), ("h", 1, "2026-07-03 00:00:00", "a")]
    df = spark.createDataFrame(rows, "batch_file string, doc_index int, received_at string, doc string") \
        .selectExpr("batch_file", "doc_index", "CAST(received_at AS timestamp_ntz) AS received_at", "doc")
    assert [tuple(r) for r in audits.duplicate_deliveries(df).collect()] == [("g", "f", 2)]
