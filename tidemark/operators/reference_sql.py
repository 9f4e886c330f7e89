"""Reference SQL (DuckDB dialect) for checking queries against an independent engine.

Each constant computes, over the landed tables registered as views under
their names, what the query of the same name returns. The SQL restates the
rules directly (window functions for first arrival, plain CASE for the
rule order), so agreement with the Spark operators is a real check.
"""

from __future__ import annotations

from tidemark.functions.text import EMAIL_PATTERN, NULL_TOKENS

# Unicode white space stripped from both ends of landed text.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nul(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _id(c: str) -> str:
    t = _trim(_nul(c))
    d = f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') " \
        f"THEN TRY_CAST({t} AS DECIMAL(38,6)) END)"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def _ts(c: str) -> str:
    t = _trim(_nul(c))
    return (f"(CASE WHEN regexp_full_match({t}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?') "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END)")


# Client lines tagged with the first failed rule among rules 1-4.
_CLIENT_TAGGED = f"""
lines AS (
  SELECT src_file, src_line, landed_at,
         {_id('client_id')} AS client_id,
         {_trim(f"coalesce({_nul('name')}, 'Unknown')")} AS name,
         {_nul('email')} IS NOT NULL AS has_email,
         lower({_trim(_nul('email'))}) AS email,
         {_ts('date_inscription')} AS date_inscription,
         {_trim(f"coalesce({_nul('country')}, 'Unknown')")} AS country
  FROM client_records
),
tagged AS (
  SELECT *, CASE
    WHEN client_id IS NULL OR NOT has_email THEN 'null_critical'
    WHEN date_inscription IS NULL THEN 'invalid_date'
    WHEN date_inscription > TIMESTAMP '2025-01-01 00:00:00' THEN 'future_date'
    WHEN NOT coalesce(regexp_full_match(email, '{EMAIL_PATTERN}'), false) THEN 'invalid_email'
  END AS reason
  FROM lines
),
by_id AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY landed_at, src_file, src_line) AS rn
    FROM tagged WHERE reason IS NULL) WHERE rn = 1
),
by_email AS (
  SELECT * FROM (
    SELECT * EXCLUDE (rn),
           row_number() OVER (PARTITION BY email ORDER BY landed_at, src_file, src_line) AS rn
    FROM by_id) WHERE rn = 1
)"""

CLEAN_CLIENTS = f"""
WITH {_CLIENT_TAGGED}
SELECT client_id, name, email, date_inscription, country FROM by_email
"""

CLIENTS_CLEANING_STATS = f"""
WITH {_CLIENT_TAGGED},
counts AS (
  SELECT count(*) AS initial_rows,
         count(*) FILTER (WHERE reason = 'null_critical') AS removed_null_critical,
         count(*) FILTER (WHERE reason = 'invalid_date') AS removed_invalid_dates,
         count(*) FILTER (WHERE reason = 'future_date') AS removed_future_dates,
         count(*) FILTER (WHERE reason = 'invalid_email') AS removed_invalid_emails,
         count(*) FILTER (WHERE reason IS NULL) AS passing
  FROM tagged
)
SELECT initial_rows, removed_null_critical, removed_invalid_dates, removed_future_dates,
       removed_invalid_emails, passing - (SELECT count(*) FROM by_email) AS removed_duplicates,
       (SELECT count(*) FROM by_email) AS final_rows,
       CASE WHEN initial_rows = 0 THEN 0.0
            ELSE (initial_rows - (SELECT count(*) FROM by_email)) * 100.0 / initial_rows
       END AS data_loss_percentage
FROM counts
"""

REPEATED_PURCHASE_IDS = f"""
WITH lines AS (
  SELECT {_id('purchase_id')} AS purchase_id, client_id, date_purchase, amount, product,
         landed_at, src_file, src_line
  FROM purchase_records
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY landed_at, src_file, src_line) AS rn
  FROM lines WHERE purchase_id IS NOT NULL
)
SELECT purchase_id, count(*) AS lines,
       count(DISTINCT {{'c': client_id, 'd': date_purchase, 'a': amount, 'p': product}}) AS variants,
       max(src_file) FILTER (WHERE rn = 1) AS first_src_file,
       max(src_line) FILTER (WHERE rn = 1) AS first_src_line
FROM ranked GROUP BY purchase_id HAVING count(*) >= 2
"""

REFRESH_INFO = """
SELECT last_refresh, total_refresh_time_seconds, total_records_loaded, collections_refreshed, details
FROM refresh_meta WHERE _id = 'refresh_info'
"""


def _amount(c: str) -> str:
    t = _trim(_nul(c))
    return (f"(CASE WHEN regexp_full_match({t}, "
            f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _money_sum(c: str) -> str:
    return f"sum(CAST({c} AS DECIMAL(38,6)))"


def _half_up_mean(c: str) -> str:
    # Exact half-up mean at 2 decimals from unscaled integers (amounts are positive here).
    s = f"CAST({_money_sum(c)} * 1000000 AS HUGEINT)"
    return f"CAST((2 * {s} + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100"


def _round_sum(c: str) -> str:
    return f"CAST(round({_money_sum(c)}, 2) AS DOUBLE)"


# Purchase lines tagged through rule 7 (needs the client CTEs above).
_PURCHASE_TAGGED = f"""{_CLIENT_TAGGED},
plines AS (
  SELECT src_file, src_line, landed_at,
         {_id('purchase_id')} AS purchase_id, {_id('client_id')} AS client_id,
         {_nul('date_purchase')} IS NOT NULL AS has_date, {_nul('amount')} IS NOT NULL AS has_amount,
         {_ts('date_purchase')} AS date_purchase, {_amount('amount')} AS amount,
         {_trim(f"coalesce({_nul('product')}, 'Unknown Product')")} AS product
  FROM purchase_records
),
ptag AS (
  SELECT *, CASE
    WHEN purchase_id IS NULL OR client_id IS NULL OR NOT has_amount OR NOT has_date THEN 'null_critical'
    WHEN date_purchase IS NULL THEN 'invalid_date'
    WHEN date_purchase > TIMESTAMP '2025-01-01 00:00:00' THEN 'future_date'
    WHEN amount IS NULL OR isnan(amount) OR amount <= 0 THEN 'invalid_amount'
    WHEN client_id NOT IN (SELECT client_id FROM by_email) THEN 'invalid_client'
  END AS reason
  FROM plines
),
fence AS (
  SELECT count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
  FROM ptag WHERE reason IS NULL
),
ptag6 AS (
  SELECT p.* REPLACE (CASE WHEN p.reason IS NULL AND (p.amount < f.q1 - 3 * (f.q3 - f.q1)
                            OR p.amount > f.q3 + 3 * (f.q3 - f.q1)) THEN 'outlier'
                           ELSE p.reason END AS reason)
  FROM ptag p, fence f
),
pwin AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY landed_at, src_file, src_line) AS rn
    FROM ptag6 WHERE reason IS NULL) WHERE rn = 1
)"""

CLEAN_PURCHASES = f"""
WITH {_PURCHASE_TAGGED}
SELECT purchase_id, client_id, date_purchase, amount, product FROM pwin
"""

PURCHASES_CLEANING_STATS = f"""
WITH {_PURCHASE_TAGGED},
c AS (
  SELECT count(*) AS initial_rows,
         count(*) FILTER (WHERE reason = 'null_critical') AS removed_null_critical,
         count(*) FILTER (WHERE reason = 'invalid_date') AS removed_invalid_dates,
         count(*) FILTER (WHERE reason = 'future_date') AS removed_future_dates,
         count(*) FILTER (WHERE reason = 'invalid_amount') AS removed_invalid_amounts,
         count(*) FILTER (WHERE reason = 'invalid_client') AS removed_invalid_clients,
         count(*) FILTER (WHERE reason = 'outlier') AS removed_outliers,
         count(*) FILTER (WHERE reason IS NULL) AS passing,
         (SELECT count(*) FROM pwin) AS final_rows
  FROM ptag6
)
SELECT initial_rows, removed_null_critical, removed_invalid_dates, removed_future_dates,
       removed_invalid_amounts, removed_invalid_clients, removed_outliers,
       passing - final_rows AS removed_duplicates, final_rows,
       CASE WHEN initial_rows = 0 THEN 0.0
            ELSE (initial_rows - final_rows) * 100.0 / initial_rows END AS data_loss_percentage
FROM c
"""

AMOUNT_FENCE = f"""
WITH {_PURCHASE_TAGGED}
SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper
FROM fence
"""

CLIENT_SUMMARY = f"""
WITH {_PURCHASE_TAGGED},
s AS (
  SELECT client_id, {_round_sum('amount')} AS total_achats, {_half_up_mean('amount')} AS panier_moyen,
         count(*) AS nb_achats, min(date_purchase) AS premier_achat, max(date_purchase) AS dernier_achat
  FROM pwin GROUP BY client_id
)
SELECT c.client_id, c.name, c.email, c.date_inscription, c.country,
       coalesce(s.total_achats, 0.0) AS total_achats, coalesce(s.panier_moyen, 0.0) AS panier_moyen,
       coalesce(s.nb_achats, 0) AS nb_achats, s.premier_achat, s.dernier_achat
FROM by_email c LEFT JOIN s USING (client_id)
"""

PRODUCT_STATS = f"""
WITH {_PURCHASE_TAGGED}
SELECT product, {_round_sum('amount')} AS chiffre_affaires, {_half_up_mean('amount')} AS prix_moyen,
       count(*) AS nb_ventes
FROM pwin GROUP BY product
"""

ALSO_BOUGHT = f"""
WITH {_PURCHASE_TAGGED},
bought AS (SELECT DISTINCT client_id, product FROM pwin),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
shared AS (
  SELECT a.product, b.product AS other_product, count(*) AS shared_clients
  FROM bought a JOIN bought b ON a.client_id = b.client_id AND a.product <> b.product
  GROUP BY ALL)
SELECT s.product, row_number() OVER (
         PARTITION BY s.product ORDER BY shared_clients DESC, o.n DESC, other_product) AS rank,
       other_product, shared_clients, shared_clients / p.n AS share
FROM shared s JOIN buyers p ON p.product = s.product JOIN buyers o ON o.product = s.other_product
QUALIFY rank <= 10
"""

MONTHLY_SALES = f"""
WITH {_PURCHASE_TAGGED}
SELECT strftime(date_purchase, '%Y-%m') AS mois, {_round_sum('amount')} AS chiffre_affaires,
       {_half_up_mean('amount')} AS panier_moyen, count(*) AS nb_achats
FROM pwin GROUP BY 1
"""


def _half_up_mean_of(col: str) -> str:
    # Exact half-up mean at 2 decimals of a column of 2-decimal values (non-negative).
    s = f"CAST(sum(CAST({col} AS DECIMAL(38,2))) * 100 AS HUGEINT)"
    return f"CAST((2 * {s} + count(*)) // (2 * count(*)) AS DOUBLE) / 100"


_SUMMARY = f"""{_PURCHASE_TAGGED},
s AS (
  SELECT client_id, {_round_sum('amount')} AS total_achats, {_half_up_mean('amount')} AS panier_moyen,
         count(*) AS nb_achats
  FROM pwin GROUP BY client_id
),
summary AS (
  SELECT c.client_id, c.country, coalesce(s.total_achats, 0.0) AS total_achats,
         coalesce(s.panier_moyen, 0.0) AS panier_moyen, coalesce(s.nb_achats, 0) AS nb_achats
  FROM by_email c LEFT JOIN s USING (client_id)
),
months AS (
  SELECT strftime(date_purchase, '%Y-%m') AS mois, {_round_sum('amount')} AS chiffre_affaires,
         {_half_up_mean('amount')} AS panier_moyen, count(*) AS nb_achats
  FROM pwin GROUP BY 1
),
products AS (
  SELECT product, {_round_sum('amount')} AS chiffre_affaires, count(*) AS nb_ventes
  FROM pwin GROUP BY product
)"""

COUNTRY_STATS = f"""
WITH {_SUMMARY}
SELECT country, count(*) AS total_clients, {_round_sum('total_achats')} AS total_ca,
       {_half_up_mean_of('total_achats')} AS ca_moyen, {_half_up_mean_of('panier_moyen')} AS panier_moyen
FROM summary GROUP BY country
"""

COUNTRY_REVENUE = f"""
WITH {_SUMMARY}
SELECT country, {_round_sum('total_achats')} AS total_ca, count(*) AS nb_clients
FROM summary GROUP BY country
"""

SALES_SUMMARY = f"""
WITH {_SUMMARY}
SELECT coalesce({_round_sum('chiffre_affaires')}, 0.0) AS total_ca,
       coalesce(sum(nb_achats), 0)::BIGINT AS total_achats,
       coalesce({_half_up_mean_of('panier_moyen')}, 0.0) AS panier_moyen_global,
       count(*) AS nb_mois
FROM months
"""

PRODUCT_KPIS = f"""
WITH {_SUMMARY}
SELECT count(*) AS nb_products, coalesce({_round_sum('chiffre_affaires')}, 0.0) AS total_revenue,
       coalesce(sum(nb_ventes), 0)::BIGINT AS total_sales
FROM products
"""

MONTHLY_TREND = f"""
WITH {_SUMMARY}
SELECT CAST(row_number() OVER (ORDER BY mois) AS INTEGER) AS position, mois, chiffre_affaires,
       panier_moyen, nb_achats
FROM months
"""

ORPHAN_CLIENT_IDS = f"""
WITH {_PURCHASE_TAGGED}
SELECT client_id, count(*) AS lines, {_round_sum('amount')} AS amount_total,
       min(landed_at) AS first_landed_at
FROM ptag WHERE reason = 'invalid_client' GROUP BY client_id
"""

TYPED_PURCHASE_LINES = f"""
SELECT src_file, src_line, landed_at, {_id('purchase_id')} AS purchase_id,
       {_id('client_id')} AS client_id, {_ts('date_purchase')} AS date_purchase,
       {_amount('amount')} AS amount, {_trim(_nul('product'))} AS product
FROM purchase_records
"""

REJECTED_PURCHASES = f"""
WITH {_PURCHASE_TAGGED},
kept AS (SELECT src_file, src_line, count(*) AS n FROM pwin GROUP BY 1, 2),
raw AS (
  SELECT src_file, src_line, landed_at, purchase_id AS purchase_id_text FROM purchase_records
),
numbered AS (
  SELECT p.src_file, p.src_line, p.reason,
         row_number() OVER (PARTITION BY p.src_file, p.src_line ORDER BY p.reason NULLS LAST) AS copy
  FROM ptag6 p
)
SELECT n.src_file, n.src_line,
       (SELECT any_value(purchase_id_text) FROM raw r
         WHERE r.src_file = n.src_file AND r.src_line = n.src_line) AS purchase_id,
       coalesce(n.reason, 'duplicate') AS reason
FROM numbered n LEFT JOIN kept k ON n.src_file = k.src_file AND n.src_line = k.src_line
WHERE n.reason IS NOT NULL OR k.n IS NULL OR n.copy > k.n
"""

DISTINCT_COUNTRIES = f"""
WITH {_SUMMARY}
SELECT DISTINCT country FROM summary
"""

PRODUCTS_BY_REVENUE = f"""
WITH {_PURCHASE_TAGGED}
SELECT CAST(row_number() OVER (ORDER BY chiffre_affaires DESC, product) AS INTEGER) AS position,
       product, chiffre_affaires, prix_moyen, nb_ventes
FROM (SELECT product, {_round_sum('amount')} AS chiffre_affaires,
             {_half_up_mean('amount')} AS prix_moyen, count(*) AS nb_ventes
      FROM pwin GROUP BY product)
"""

TOP_COUNTRIES = f"""
WITH {_SUMMARY}
SELECT CAST(row_number() OVER (ORDER BY total_ca DESC, country) AS INTEGER) AS rank,
       country, total_ca, nb_clients
FROM (SELECT country, {_round_sum('total_achats')} AS total_ca, count(*) AS nb_clients
      FROM summary GROUP BY country)
QUALIFY rank <= 10
"""

REJECTED_CLIENTS = f"""
WITH {_CLIENT_TAGGED},
kept AS (SELECT src_file, src_line, count(*) AS n FROM by_email GROUP BY 1, 2),
raw AS (SELECT src_file, src_line, any_value(client_id) AS client_id_text
        FROM client_records GROUP BY 1, 2),
numbered AS (
  SELECT src_file, src_line, reason,
         row_number() OVER (PARTITION BY src_file, src_line ORDER BY reason NULLS LAST) AS copy
  FROM tagged
)
SELECT n.src_file, n.src_line, r.client_id_text AS client_id, coalesce(n.reason, 'duplicate') AS reason
FROM numbered n
LEFT JOIN kept k ON n.src_file = k.src_file AND n.src_line = k.src_line
LEFT JOIN raw r ON n.src_file = r.src_file AND n.src_line = r.src_line
WHERE n.reason IS NOT NULL OR k.n IS NULL OR n.copy > k.n
"""

QUALITY_GATE = f"""
WITH {_PURCHASE_TAGGED},
c AS (SELECT client_id, name, email, date_inscription, country FROM by_email),
p AS (SELECT purchase_id, client_id, date_purchase, amount, product FROM pwin)
SELECT 'clients' AS dataset, count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS duplicates,
       coalesce(sum((client_id IS NULL)::INT + (name IS NULL)::INT + (email IS NULL)::INT
           + (date_inscription IS NULL)::INT + (country IS NULL)::INT), 0)::BIGINT AS total_nulls,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS passed
FROM c
UNION ALL
SELECT 'purchases', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p)),
       coalesce(sum((purchase_id IS NULL)::INT + (client_id IS NULL)::INT + (date_purchase IS NULL)::INT
           + (amount IS NULL)::INT + (product IS NULL)::INT), 0)::BIGINT,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM p))
FROM p
"""

CLIENT_REPORT = f"""
WITH {_PURCHASE_TAGGED},
s AS (
  SELECT client_id, {_round_sum('amount')} AS total_achats, {_half_up_mean('amount')} AS panier_moyen,
         count(*) AS nb_achats
  FROM pwin GROUP BY client_id
)
SELECT c.client_id, c.name, c.email, c.country,
       format('{{:,.2f}} €', coalesce(s.total_achats, 0.0)) AS total,
       format('{{:,.2f}} €', coalesce(s.panier_moyen, 0.0)) AS basket,
       coalesce(s.nb_achats, 0) AS nb_achats
FROM by_email c LEFT JOIN s USING (client_id)
"""

COUNTRY_CLIENT_SHARE = f"""
WITH {_SUMMARY}
SELECT country, count(*) AS clients,
       count(*)::DOUBLE / (SELECT count(*) FROM summary)::DOUBLE AS share
FROM summary GROUP BY country
"""

PRODUCT_REVENUE_SHARE = f"""
WITH {_SUMMARY},
t AS (SELECT CAST(sum(CAST(chiffre_affaires AS DECIMAL(38,6))) AS DOUBLE) AS total FROM products)
SELECT product, chiffre_affaires,
       CASE WHEN t.total = 0 THEN NULL ELSE chiffre_affaires / t.total END AS share
FROM products, t
"""

SPEND_HISTOGRAM = f"""
WITH {_SUMMARY},
c AS (SELECT total_achats AS x, CAST(round(total_achats * 100) AS BIGINT) AS xc FROM summary),
r AS (SELECT min(x) AS m, max(x) AS mx, min(xc) AS lo, max(xc) AS hi FROM c),
b AS (
  SELECT CASE WHEN r.hi = r.lo THEN 1
              ELSE least(((c.xc - r.lo) * 30) // (r.hi - r.lo) + 1, 30) END AS bin,
         r.m, (r.mx - r.m) / 30 AS w
  FROM c, r
)
SELECT CAST(bin AS INTEGER) AS bin, m + (bin - 1) * w AS lower, m + bin * w AS upper,
       count(*) AS clients
FROM b GROUP BY bin, m, w
"""

REFRESH_TOTALS = """
WITH u AS (SELECT DISTINCT * FROM refresh_loads)
SELECT run_id, max(loaded_at) AS last_refresh,
       CAST(round(sum(CAST(elapsed_time AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_refresh_time_seconds,
       CAST(sum(count) AS BIGINT) AS total_records_loaded,
       list(collection ORDER BY position) AS collections_refreshed,
       list({'collection': collection, 'count': count, 'elapsed_time': elapsed_time}
            ORDER BY position) AS details
FROM u GROUP BY run_id
"""
