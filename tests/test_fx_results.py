"""Every exchange-rate job equals its plain-SQL statement on the sample and odd tables."""

import pytest

from ratebook import catalog
from ratebook.plans import fx_sql
from tests.sql_compare import assert_same_rows

CASES = {
    "fx_convert": (catalog.fx_convert, fx_sql.NEAREST_RATE_CONVERSION_SQL),
    "fx_conversion_staleness": (catalog.fx_conversion_staleness, fx_sql.CONVERSION_STALENESS_SQL),
    "fx_reverse_rates": (catalog.fx_reverse_rates, fx_sql.REVERSED_PAIRS_SQL),
    "fx_fill_inverse": (catalog.fx_fill_inverse, fx_sql.FILLED_INVERSE_SQL),
    "fx_add_quotes": (catalog.fx_add_quotes, fx_sql.ADDED_QUOTES_SQL),
    "fx_monthly_avg": (catalog.fx_monthly_avg, fx_sql.MONTHLY_MEANS_SQL),
    "fx_yearly_avg": (catalog.fx_yearly_avg, fx_sql.YEARLY_MEANS_SQL),
    "fx_update_avgs": (catalog.fx_update_avgs, fx_sql.ALL_MEANS_SQL),
    "fx_audit_conversion": (catalog.fx_audit_conversion, fx_sql.AUDITED_CONVERSION_SQL),
    "fx_audit_avgs": (catalog.fx_audit_avgs, fx_sql.AUDITED_MEANS_SQL),
    "fx_pair_coverage": (catalog.fx_pair_coverage, fx_sql.PAIR_COVERAGE_SQL),
    "fx_period_means": (catalog.fx_period_means, fx_sql.PERIOD_MEANS_SQL),
    "fx_rates_with_currencies": (catalog.fx_rates_with_currencies,
                                 fx_sql.RATES_WITH_CURRENCIES_SQL),
    "rates_key_violations": (catalog.rates_key_violations, fx_sql.RATE_KEY_VIOLATIONS_SQL),
    "rates_currency_fk_violations": (catalog.rates_currency_fk_violations,
                                     fx_sql.CURRENCY_FK_VIOLATIONS_SQL),
    "rates_reverse_conflicts": (catalog.rates_reverse_conflicts, fx_sql.REVERSE_CONFLICTS_SQL),
    "currency_violations": (catalog.currency_violations, fx_sql.CURRENCY_VIOLATIONS_SQL),
    "rates_inverse_mismatch": (catalog.rates_inverse_mismatch, fx_sql.INVERSE_MISMATCH_SQL),
    "fx_rates_load": (catalog.fx_rates_load, fx_sql.CHECKED_FEED_SQL),
    "fx_rates_build": (catalog.fx_rates_build, fx_sql.BUILT_RATES_SQL),
    "fx_lookup": (catalog.fx_lookup, fx_sql.LOOKUP_SQL),
    "fx_ingest": (catalog.fx_ingest, fx_sql.INGEST_LOG_SQL),
    "fx_refresh_avgs": (catalog.fx_refresh_avgs, fx_sql.REFRESHED_MEANS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, name, tables):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), folder, sql)
