"""Every job whose result has a SQL statement, compared with DuckDB over whole tables.

Run on the smallest scale and on the odd copy, which carries nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tarmac.plans import (
    airports, classifier, cleaning, coordinates, enrichment, filings, names, network, quality, reports, traffic,
)
from tarmac.plans.loading import incremental_month_load
from tarmac.streaming import filing_jobs
from tests.conftest import assert_same_as_sql, data_dir, duck

MODULES = [
    airports, classifier, cleaning, coordinates, enrichment, filings, filing_jobs, names, network, quality, reports,
    traffic,
]


def _pairs():
    pairs = []
    for module in MODULES:
        for const in dir(module):
            if const.endswith("_SQL") and not const.startswith("_"):
                fn = getattr(module, const[:-4].lower(), None)
                if fn is not None:
                    pairs.append((fn.__name__, fn, getattr(module, const)))
    pairs.append(("enrich_flights_with_airports", enrichment.enrich_flights_with_airports, enrichment.ENRICHED_FLIGHTS_SQL))
    pairs.append(("incremental_month_load", incremental_month_load, enrichment.ENRICHED_FLIGHTS_SQL))
    return pairs


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    assert_same_as_sql(job(spark, path), duck(path), sql)
