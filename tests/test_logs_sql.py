"""Log queries against their SQL statements on the stored tables."""

import pytest

from courtlens.plans import logs as Q
from courtlens.plans import scraper as S
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (Q.scrape_log_outcomes, Q.SCRAPE_LOG_OUTCOMES_SQL),
    (Q.run_throughput, Q.RUN_THROUGHPUT_SQL),
    (Q.retry_time_lost, Q.RETRY_TIME_LOST_SQL),
    (Q.log_file_reconcile, Q.LOG_FILE_RECONCILE_SQL),
    (S.page_worklist, S.PAGE_WORKLIST_SQL),
    (S.resume_worklist, S.RESUME_WORKLIST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), root, sql)
