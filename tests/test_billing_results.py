"""Every billing job equals its plain-SQL statement on the sample and odd tables."""

import os

import pytest

from ratebook import catalog
from ratebook.plans import billing_sql
from tests.sql_compare import assert_same_rows

CASES = {
    "billing_label_purchases": (catalog.billing_label_purchases, billing_sql.LABELLED_ITEMS_SQL),
    "billing_active_revenue": (catalog.billing_active_revenue, billing_sql.ACTIVE_REVENUE_SQL),
    "billing_customer_history": (catalog.billing_customer_history,
                                 billing_sql.CUSTOMER_HISTORY_SQL),
    "billing_top_invoiced_users": (catalog.billing_top_invoiced_users,
                                   billing_sql.TOP_INVOICED_USERS_SQL),
    "billing_user_month_invoices": (catalog.billing_user_month_invoices,
                                    billing_sql.USER_MONTH_ITEMS_SQL),
    "billing_domain_hosting": (catalog.billing_domain_hosting, billing_sql.DOMAIN_HOSTING_SQL),
    "billing_domain_invoices": (catalog.billing_domain_invoices, billing_sql.DOMAIN_INVOICES_SQL),
    "billing_revenue_by_month": (catalog.billing_revenue_by_month,
                                 billing_sql.REVENUE_BY_MONTH_SQL),
    "billing_new_renew_revenue": (catalog.billing_new_renew_revenue,
                                  billing_sql.NEW_RENEW_REVENUE_SQL),
    "billing_orphan_items": (catalog.billing_orphan_items, billing_sql.ORPHAN_ITEMS_SQL),
    "billing_duplicate_items": (catalog.billing_duplicate_items, billing_sql.DUPLICATE_ITEMS_SQL),
    "billing_user_summary": (catalog.billing_user_summary, billing_sql.USER_SUMMARY_SQL),
    "billing_invoice_totals": (catalog.billing_invoice_totals, billing_sql.INVOICE_TOTALS_SQL),
    "billing_relid_type_conflicts": (catalog.billing_relid_type_conflicts,
                                     billing_sql.RELID_TYPE_CONFLICTS_SQL),
    "billing_hosting_domain_links": (catalog.billing_hosting_domain_links,
                                     billing_sql.HOSTING_DOMAIN_LINKS_SQL),
    "billing_key_profile": (catalog.billing_key_profile, billing_sql.KEY_PROFILE_SQL),
    "billing_relationship_scores": (catalog.billing_relationship_scores,
                                    billing_sql.RELATIONSHIP_SCORES_SQL),
    "domain_key_violations": (catalog.domain_key_violations, billing_sql.DOMAIN_KEY_VIOLATIONS_SQL),
    "hosting_key_violations": (catalog.hosting_key_violations,
                               billing_sql.HOSTING_KEY_VIOLATIONS_SQL),
    "billing_length_violations": (catalog.billing_length_violations,
                                  billing_sql.LENGTH_VIOLATIONS_SQL),
    "billing_date_violations": (catalog.billing_date_violations, billing_sql.DATE_VIOLATIONS_SQL),
    "billing_null_violations": (catalog.billing_null_violations, billing_sql.NULL_VIOLATIONS_SQL),
    "billing_stage_load": (catalog.billing_stage_load, billing_sql.STAGED_INVOICE_SQL),
    "billing_batch_run": (catalog.billing_batch_run, billing_sql.BATCH_REVENUE_SQL),
    "billing_product_renewals": (catalog.billing_product_renewals,
                                 billing_sql.PRODUCT_RENEWALS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, name, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), folder, sql)
