"""Plain SQL (DuckDB dialect) stating what each billing job returns.

Tests run these over the same tables and compare them with the Spark jobs.
They use real joins and window functions, independent of the Spark plans.
"""

from __future__ import annotations

from ratebook.plans.billing_profile import CANDIDATES
from ratebook.plans.sql_text import day_first

_INVOICE = ["invoiceid", "userid", "type", "relid", "description", "amount", "duedate",
            "invoice_label"]
_DOMAIN_TYPES = "('DomainRegister', 'DomainTransfer', 'Domain')"
_ORDER = ("duedate ASC NULLS LAST, invoiceid ASC NULLS LAST, type ASC NULLS LAST, "
          "description ASC NULLS LAST, amount ASC NULLS LAST, invoice_label ASC NULLS LAST")

_TYPED_INVOICE = f"""
SELECT invoiceid, userid, type, relid, description, amount, {day_first("duedate")} AS duedate,
       invoice_label
FROM stg_invoice"""


def _labelled(source: str) -> str:
    return f"""
SELECT invoiceid, userid, type, relid, description, amount, duedate, invoice_label,
       CASE WHEN invoiceid IS NULL OR relid IS NULL OR type IS NULL OR description IS NULL
            THEN NULL WHEN rn = 1 THEN 'new' ELSE 'renew' END AS purchase_type
FROM (SELECT *, row_number() OVER (PARTITION BY userid, relid ORDER BY {_ORDER}) AS rn
      FROM ({source}))"""


LABELLED_ITEMS_SQL = _labelled(_TYPED_INVOICE)

CUSTOMER_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS position, *
FROM ({_labelled(_TYPED_INVOICE + " WHERE userid = 1001")})
ORDER BY position LIMIT 10
"""

TOP_INVOICED_USERS_SQL = f"""
SELECT userid, count(*) AS invoice_count
FROM ({_TYPED_INVOICE})
WHERE duedate >= DATE '2018-08-01' AND duedate < DATE '2018-09-01'
GROUP BY userid ORDER BY invoice_count DESC, userid ASC LIMIT 10
"""

USER_MONTH_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS position, *
FROM ({_TYPED_INVOICE})
WHERE userid = 1001 AND duedate >= DATE '2018-08-01' AND duedate < DATE '2018-09-01'
ORDER BY position LIMIT 10
"""


def _revenue(items: str, domains: str, month: bool) -> str:
    m_sel = "CAST(date_trunc('month', i.duedate) AS DATE) AS month, " if month else ""
    m_grp = "1, 2" if month else "1"
    return f"""
SELECT {m_sel}d.type AS product_type, CAST(sum(i.amount) AS DECIMAL(28,2)) AS total_revenue,
       count(i.invoiceid) AS total_invoices
FROM ({items}) i JOIN ({domains}) d ON d.userid = i.userid
GROUP BY {m_grp}"""


ACTIVE_REVENUE_SQL = _revenue(
    f"{_TYPED_INVOICE} WHERE {day_first('duedate')} = DATE '2019-10-01'",
    "SELECT * FROM stg_domain WHERE status = 'Active'", month=False) + """
ORDER BY total_revenue DESC NULLS FIRST, product_type ASC NULLS FIRST LIMIT 10"""

REVENUE_BY_MONTH_SQL = _revenue(
    f"{_TYPED_INVOICE} WHERE {day_first('duedate')} IS NOT NULL",
    "SELECT * FROM stg_domain WHERE status = 'Active'", month=True)

DOMAIN_HOSTING_SQL = f"""
SELECT d.id AS domain_id, d.userid AS domain_userid, d.type AS domain_type,
       d.domain AS domain_name, {day_first("d.registrationdate")} AS domain_registrationdate,
       d.status AS domain_status, {day_first("d.nextduedate")} AS domain_nextduedate,
       h.id AS hosting_id, h.packageid AS hosting_packageid,
       {day_first("h.regdate")} AS hosting_regdate, h.domain AS hosting_domain,
       h.domainstatus AS hosting_domainstatus, {day_first("h.nextduedate")} AS hosting_nextduedate
FROM stg_domain d JOIN stg_hosting h ON h.userid = d.userid
"""

DOMAIN_INVOICES_SQL = f"""
SELECT d.id AS domain_id, d.userid AS domain_userid, d.type AS domain_type,
       d.domain AS domain_name, {day_first("d.registrationdate")} AS domain_registrationdate,
       d.status AS domain_status, {day_first("d.nextduedate")} AS domain_nextduedate,
       i.invoiceid AS invoice_id, i.type AS invoice_type, i.relid AS invoice_relid,
       i.description AS invoice_description, i.amount AS invoice_amount,
       {day_first("i.duedate")} AS invoice_duedate, i.invoice_label
FROM stg_domain d JOIN stg_invoice i ON i.userid = d.userid
"""

NEW_RENEW_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', duedate) AS DATE) AS month, purchase_type, count(*) AS items,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(DISTINCT userid) AS users
FROM ({LABELLED_ITEMS_SQL}) GROUP BY 1, 2
"""


def _orphans(types: str, services: str) -> str:
    return f"""
SELECT i.invoiceid, i.userid, i.type, i.relid,
       CASE WHEN i.relid IS NULL THEN 'null_relid'
            WHEN NOT EXISTS (SELECT 1 FROM {services} s WHERE s.id = i.relid) THEN 'no_service'
            ELSE 'other_user' END AS reason
FROM stg_invoice i
WHERE i.type IN {types}
  AND NOT EXISTS (SELECT 1 FROM {services} s WHERE s.id = i.relid AND s.userid = i.userid)"""


ORPHAN_ITEMS_SQL = (_orphans(_DOMAIN_TYPES, "stg_domain") + "\nUNION ALL\n"
                    + _orphans("('Hosting', 'Upgrade')", "stg_hosting"))

DUPLICATE_ITEMS_SQL = f"""
SELECT {", ".join(_INVOICE)}, count(*) AS copies FROM stg_invoice GROUP BY ALL HAVING count(*) > 1
"""

USER_SUMMARY_SQL = f"""
WITH users AS (
    SELECT userid FROM stg_domain UNION SELECT userid FROM stg_hosting
    UNION SELECT userid FROM stg_invoice
),
d AS (SELECT userid, count(DISTINCT id) AS domains,
             count(DISTINCT CASE WHEN status = 'Active' THEN id END) AS active_domains
      FROM stg_domain GROUP BY userid),
h AS (SELECT userid, count(DISTINCT id) AS hostings FROM stg_hosting GROUP BY userid),
i AS (SELECT userid, count(*) AS items, sum(amount) AS billed, min(duedate) AS first_due,
             max(duedate) AS last_due FROM ({_TYPED_INVOICE}) GROUP BY userid)
SELECT u.userid, coalesce(d.domains, 0) AS domains, coalesce(d.active_domains, 0) AS active_domains,
       coalesce(h.hostings, 0) AS hostings, coalesce(i.items, 0) AS items,
       CAST(i.billed AS DECIMAL(28,2)) AS billed, i.first_due, i.last_due
FROM users u LEFT JOIN d USING (userid) LEFT JOIN h USING (userid) LEFT JOIN i USING (userid)
"""

INVOICE_TOTALS_SQL = f"""
SELECT invoiceid, min(userid) AS userid, count(DISTINCT userid) AS users, count(*) AS items,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total, min(duedate) AS first_due,
       max(duedate) AS last_due, count(DISTINCT invoice_label) AS labels
FROM ({_TYPED_INVOICE}) WHERE invoiceid IS NOT NULL GROUP BY invoiceid
"""

RELID_TYPE_CONFLICTS_SQL = f"""
SELECT userid, relid, count(DISTINCT type) AS types, count(*) AS items,
       bool_or(coalesce(type IN {_DOMAIN_TYPES}, false)) AS has_domain,
       bool_or(coalesce(type = 'Hosting', false)) AS has_hosting
FROM stg_invoice WHERE relid IS NOT NULL GROUP BY userid, relid
HAVING count(DISTINCT type) > 1
"""


def _match_name(expr: str) -> str:
    low = f"lower(trim({expr}))"
    return f"(CASE WHEN starts_with({low}, 'www.') THEN substr({low}, 5) ELSE {low} END)"


_NO_NAME = "h.domain IS NULL OR trim(h.domain) = ''"
_SAME_NAME = f"d.userid = h.userid AND {_match_name('d.domain')} = {_match_name('h.domain')}"
HOSTING_DOMAIN_LINKS_SQL = f"""
SELECT h.id AS hosting_id, h.userid, h.domain AS hosting_domain,
       CASE WHEN {_NO_NAME} THEN NULL
            ELSE (SELECT min(d.id) FROM stg_domain d WHERE {_SAME_NAME}) END AS domain_id,
       CASE WHEN {_NO_NAME} THEN 0
            ELSE (SELECT count(DISTINCT d.id) FROM stg_domain d WHERE {_SAME_NAME}) END
           AS candidates
FROM stg_hosting h
"""


def _profile(table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count({c}) AS non_null_count, count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_count "
        f"FROM {table}" for c in cols)


KEY_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile("stg_domain", ["id", "userid", "type", "registrationdate", "domain", "status",
                            "nextduedate"]),
    _profile("stg_hosting", ["id", "userid", "packageid", "regdate", "domain", "domainstatus",
                             "nextduedate"]),
    _profile("stg_invoice", _INVOICE),
])

_ALIASES = {"i": "stg_invoice", "h": "stg_hosting", "d": "stg_domain"}


def _score(c) -> str:
    cond = " AND ".join(f"l.{a} = r.{b}" for a, b in zip(c.left_cols, c.right_cols))
    left = _ALIASES[c.left]
    return (f"SELECT {c.number} AS candidate, '{c.label}' AS relation, "
            f"(SELECT count(*) FROM {left} l JOIN {_ALIASES[c.right]} r ON {cond}) AS matching_count, "
            f"(SELECT count(*) FROM {left}) AS left_rows")


RELATIONSHIP_SCORES_SQL = f"""
SELECT candidate, relation, matching_count,
       CASE WHEN left_rows > 0 THEN CAST(matching_count AS DOUBLE) / left_rows * 100.0 END
           AS percentage
FROM ({" UNION ALL ".join(_score(c) for c in CANDIDATES)})
"""


def _key_report(table: str, key: str, extra: str) -> str:
    return f"""
WITH copies AS (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)
SELECT {key}, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows{extra}
FROM copies GROUP BY {key} HAVING sum(n) > 1 OR id IS NULL
"""


DOMAIN_KEY_VIOLATIONS_SQL = _key_report(
    "stg_domain", "id", ", count(DISTINCT status) AS distinct_statuses")
HOSTING_KEY_VIOLATIONS_SQL = _key_report("stg_hosting", "id, userid", "")

_LIMITS = [("stg_domain", "id", {"type": 25, "domain": 250, "status": 20}),
           ("stg_hosting", "id", {"domain": 250, "domainstatus": 50}),
           ("stg_invoice", "invoiceid", {"type": 50, "description": 500, "invoice_label": 50})]

LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k} AS row_id, userid, "
    f"CAST(length(rtrim({c})) AS INTEGER) AS length FROM {t} WHERE length(rtrim({c})) > {n}"
    for t, k, limits in _LIMITS for c, n in limits.items())

_DATES = [("stg_domain", "registrationdate"), ("stg_domain", "nextduedate"),
          ("stg_hosting", "regdate"), ("stg_hosting", "nextduedate"), ("stg_invoice", "duedate")]

DATE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
    f"FROM {t} WHERE {c} IS NOT NULL AND {day_first(c)} IS NULL GROUP BY {c}"
    for t, c in _DATES)

NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS null_count FROM {t}"
    for t, c in [("stg_domain", "id"), ("stg_domain", "userid"), ("stg_hosting", "id"),
                 ("stg_hosting", "userid"), ("stg_invoice", "userid")])

_VALID_ITEMS = f"""
SELECT invoiceid, userid, type, relid, description, amount, {day_first("duedate")} AS duedate,
       invoice_label
FROM stg_invoice
WHERE userid IS NOT NULL
  AND NOT (duedate IS NOT NULL AND {day_first("duedate")} IS NULL)
  AND coalesce(length(rtrim(type)), 0) <= 50 AND coalesce(length(rtrim(description)), 0) <= 500
  AND coalesce(length(rtrim(invoice_label)), 0) <= 50"""

STAGED_INVOICE_SQL = _labelled(_VALID_ITEMS)

_VALID_DOMAINS = f"""
WITH d AS (SELECT DISTINCT * FROM stg_domain),
shared AS (SELECT id FROM d GROUP BY id HAVING count(*) > 1)
SELECT * FROM d
WHERE id IS NOT NULL AND userid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shared s WHERE s.id = d.id)
  AND NOT (registrationdate IS NOT NULL AND {day_first("registrationdate")} IS NULL)
  AND NOT (nextduedate IS NOT NULL AND {day_first("nextduedate")} IS NULL)
  AND coalesce(length(rtrim(type)), 0) <= 25 AND coalesce(length(rtrim(domain)), 0) <= 250
  AND coalesce(length(rtrim(status)), 0) <= 20"""

BATCH_REVENUE_SQL = _revenue(
    f"SELECT * FROM ({_VALID_ITEMS}) WHERE duedate = DATE '2019-10-01'",
    f"SELECT * FROM ({_VALID_DOMAINS}) WHERE status = 'Active'", month=False) + """
ORDER BY total_revenue DESC NULLS FIRST, product_type ASC NULLS FIRST LIMIT 10"""

PRODUCT_RENEWALS_SQL = f"""
WITH labelled AS ({LABELLED_ITEMS_SQL}),
products AS (
    SELECT userid, relid,
           max(type) FILTER (WHERE purchase_type = 'new') AS product_type,
           max(year(duedate)) FILTER (WHERE purchase_type = 'new') AS first_year,
           count(*) FILTER (WHERE purchase_type = 'new') AS news,
           count(*) FILTER (WHERE purchase_type = 'renew') AS renewals
    FROM labelled GROUP BY userid, relid
)
SELECT product_type, CAST(first_year AS INTEGER) AS first_year, count(*) AS products,
       count(*) FILTER (WHERE renewals > 0) AS renewed, CAST(sum(renewals) AS BIGINT) AS renewal_items,
       CAST(count(*) FILTER (WHERE renewals > 0) AS DOUBLE) / count(*) AS renewal_rate
FROM products WHERE news > 0 GROUP BY product_type, first_year
"""
