"""DuckDB SQL that states what the main jobs return, used by the tests.

Each statement reads the raw tables as views named after them.  The shared
pieces (client keys, attribute ids, winning wide rows and their unpivot)
are common table expressions; the job statements are assembled from them.
"""

# Distinct raw ids of the three wide sources numbered 1..N in binary text order.
CLIENT_KEYS_CTE = """
client_keys AS (
  SELECT raw_client_id, CAST(row_number() OVER (ORDER BY raw_client_id) AS INTEGER) AS client_id
  FROM (SELECT id AS raw_client_id FROM client_cards_daily
        UNION SELECT id FROM credit_cards_info
        UNION SELECT id FROM deb_cards_info) u
  WHERE raw_client_id IS NOT NULL
)"""

# Registry position of every listed attribute: sources by id, then list order.
ATTRIBUTE_IDS_CTE = """
attribute_ids AS (
  SELECT source_id, attribute_name,
         CAST(row_number() OVER (ORDER BY source_id, pos) AS INTEGER) AS attribute_id
  FROM (SELECT source_id, unnest(attribute_columns) AS attribute_name,
               unnest(range(1, len(attribute_columns) + 1)) AS pos
        FROM source_registry) r
)"""

# Winning row per (id, report_dt) of each monthly source and per
# (id, row_actual_from) of the daily source.  Rows tied on the winner
# columns are repeats; the remaining columns, NULL lowest, pick one of them
# the same way the Spark job does.
WINNERS_CTE = """
credit_won AS (
  SELECT * FROM credit_cards_info
  QUALIFY row_number() OVER (PARTITION BY id, report_dt
    ORDER BY row_update_dtime DESC, loading_id DESC, row_hash_val DESC NULLS LAST,
      client_income_amt DESC NULLS LAST,
      oi_total_amt DESC NULLS LAST,
      act_pl_os_rub_amt DESC NULLS LAST,
      payroll_client_nflag DESC NULLS LAST,
      inf_payroll_rub_amt DESC NULLS LAST,
      legal_entity_amt DESC NULLS LAST,
      inc_avg_risk_rub_amt DESC NULLS LAST,
      otf_loan_rub_amt DESC NULLS LAST,
      otf_fee_rub_amt DESC NULLS LAST,
      inf_transfer_rub_amt DESC NULLS LAST,
      cc_ever_nflag DESC NULLS LAST) = 1
),
deb_won AS (
  SELECT * FROM deb_cards_info
  QUALIFY row_number() OVER (PARTITION BY id, report_dt
    ORDER BY row_update_dtime DESC, loading_id DESC, row_hash_val DESC NULLS LAST,
      onl_bank_active_1m_nfalg DESC NULLS LAST,
      auto_pay_active_qty DESC NULLS LAST,
      cl_income_1m_amt DESC NULLS LAST,
      dep_acc_1st_open_dt DESC NULLS LAST,
      wdr_cash_6m_amt DESC NULLS LAST,
      cash_op_6m_amt DESC NULLS LAST,
      cash_3m_qty DESC NULLS LAST,
      lst_balance_amt DESC NULLS LAST,
      card_active_1m_nflag DESC NULLS LAST) = 1
),
daily_won AS (
  SELECT * FROM client_cards_daily
  QUALIFY row_number() OVER (PARTITION BY id, row_actual_from
    ORDER BY row_actual_to DESC, row_update_dtime DESC, loading_id DESC, row_hash_val DESC NULLS LAST,
      srv_mb_nflag DESC NULLS LAST,
      cc_stoplist DESC NULLS LAST,
      lne_tot_debt_int_ovrd_rub_amt DESC NULLS LAST,
      lne_tot_debt_ovrd_rub_amt DESC NULLS LAST) = 1
)"""

# The winners unpivoted to one text value per attribute, NULLs kept.
MONTHLY_EAV_CTE = """
monthly_eav AS (
  SELECT 2 AS source_id, * FROM (
      SELECT id, report_dt, row_update_dtime, loading_id, row_hash_val,
        CAST(client_income_amt AS VARCHAR) AS client_income_amt,
        CAST(oi_total_amt AS VARCHAR) AS oi_total_amt,
        CAST(act_pl_os_rub_amt AS VARCHAR) AS act_pl_os_rub_amt,
        CAST(payroll_client_nflag AS VARCHAR) AS payroll_client_nflag,
        CAST(inf_payroll_rub_amt AS VARCHAR) AS inf_payroll_rub_amt,
        CAST(legal_entity_amt AS VARCHAR) AS legal_entity_amt,
        CAST(inc_avg_risk_rub_amt AS VARCHAR) AS inc_avg_risk_rub_amt,
        CAST(otf_loan_rub_amt AS VARCHAR) AS otf_loan_rub_amt,
        CAST(otf_fee_rub_amt AS VARCHAR) AS otf_fee_rub_amt,
        CAST(inf_transfer_rub_amt AS VARCHAR) AS inf_transfer_rub_amt,
        CAST(cc_ever_nflag AS VARCHAR) AS cc_ever_nflag
      FROM credit_won) w
    UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (
       client_income_amt, oi_total_amt, act_pl_os_rub_amt, payroll_client_nflag, inf_payroll_rub_amt,
       legal_entity_amt, inc_avg_risk_rub_amt, otf_loan_rub_amt, otf_fee_rub_amt, inf_transfer_rub_amt,
       cc_ever_nflag))
  UNION ALL
  SELECT 3 AS source_id, * FROM (
      SELECT id, report_dt, row_update_dtime, loading_id, row_hash_val,
        CAST(onl_bank_active_1m_nfalg AS VARCHAR) AS onl_bank_active_1m_nfalg,
        CAST(auto_pay_active_qty AS VARCHAR) AS auto_pay_active_qty,
        CAST(cl_income_1m_amt AS VARCHAR) AS cl_income_1m_amt,
        CAST(dep_acc_1st_open_dt AS VARCHAR) AS dep_acc_1st_open_dt,
        CAST(wdr_cash_6m_amt AS VARCHAR) AS wdr_cash_6m_amt,
        CAST(cash_op_6m_amt AS VARCHAR) AS cash_op_6m_amt,
        CAST(cash_3m_qty AS VARCHAR) AS cash_3m_qty,
        CAST(lst_balance_amt AS VARCHAR) AS lst_balance_amt,
        CAST(card_active_1m_nflag AS VARCHAR) AS card_active_1m_nflag
      FROM deb_won) w
    UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (
       onl_bank_active_1m_nfalg, auto_pay_active_qty, cl_income_1m_amt, dep_acc_1st_open_dt,
       wdr_cash_6m_amt, cash_op_6m_amt, cash_3m_qty, lst_balance_amt, card_active_1m_nflag))
)"""

DAILY_EAV_CTE = """
daily_eav AS (
  SELECT * FROM (
    SELECT id, row_actual_from, row_actual_to, row_update_dtime, loading_id, row_hash_val,
      CAST(srv_mb_nflag AS VARCHAR) AS srv_mb_nflag,
      cc_stoplist,
      CAST(lne_tot_debt_int_ovrd_rub_amt AS VARCHAR) AS lne_tot_debt_int_ovrd_rub_amt,
      CAST(lne_tot_debt_ovrd_rub_amt AS VARCHAR) AS lne_tot_debt_ovrd_rub_amt
    FROM daily_won) w
  UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (
    srv_mb_nflag, cc_stoplist, lne_tot_debt_int_ovrd_rub_amt, lne_tot_debt_ovrd_rub_amt))
)"""

MONTHLY_SCD1_CTE = """
monthly_scd1 AS (
  SELECT k.client_id, a.attribute_id, e.report_dt, e.attribute_value,
         CAST(e.source_id AS INTEGER) AS source_id, e.row_update_dtime,
         e.loading_id AS row_loading_id, e.row_hash_val
  FROM monthly_eav e
  JOIN client_keys k ON k.raw_client_id = e.id
  JOIN attribute_ids a ON a.attribute_name = e.attribute_name
)"""

DAILY_SCD2_CTE = """
daily_scd2 AS (
  SELECT k.client_id, a.attribute_id, e.attribute_value, e.row_actual_from, e.row_actual_to,
         CAST(1 AS INTEGER) AS source_id, e.row_update_dtime,
         e.loading_id AS row_loading_id, e.row_hash_val
  FROM daily_eav e
  JOIN client_keys k ON k.raw_client_id = e.id
  JOIN attribute_ids a ON a.attribute_name = e.attribute_name
)"""

FACTS_CTES = ",".join([CLIENT_KEYS_CTE, ATTRIBUTE_IDS_CTE, WINNERS_CTE, MONTHLY_EAV_CTE, DAILY_EAV_CTE,
                       MONTHLY_SCD1_CTE, DAILY_SCD2_CTE])


def with_facts(select: str) -> str:
    """A statement over the fact tables ``monthly_scd1`` and ``daily_scd2``."""
    return "WITH " + FACTS_CTES + "\n" + select


MONTHLY_SCD1_SQL = with_facts("SELECT * FROM monthly_scd1")
DAILY_SCD2_SQL = with_facts("SELECT * FROM daily_scd2")
SURROGATE_KEYS_SQL = "WITH " + CLIENT_KEYS_CTE + "\nSELECT raw_client_id, client_id FROM client_keys"

# ---------------------------------------------------------------- ids, keys, reshaping

UNION_ENTITY_IDS_SQL = """
SELECT DISTINCT raw_client_id FROM (
  SELECT id AS raw_client_id FROM client_cards_daily
  UNION ALL SELECT id FROM credit_cards_info
  UNION ALL SELECT id FROM deb_cards_info) u
WHERE raw_client_id IS NOT NULL"""

INCREMENTAL_CLIENT_KEYS_SQL = """
WITH ids AS (
  SELECT DISTINCT id AS raw_client_id FROM (
    SELECT id FROM client_cards_daily UNION ALL SELECT id FROM credit_cards_info
    UNION ALL SELECT id FROM deb_cards_info) u WHERE id IS NOT NULL),
new_ids AS (SELECT raw_client_id FROM ids WHERE raw_client_id NOT IN (SELECT raw_client_id FROM client_key_map))
SELECT raw_client_id, client_id FROM client_key_map
UNION ALL
SELECT raw_client_id,
       (SELECT max(client_id) FROM client_key_map) + row_number() OVER (ORDER BY raw_client_id) AS client_id
FROM new_ids"""

JOIN_CLIENT_KEY_SQL = """
SELECT d.*, k.client_id FROM deb_cards_info d LEFT JOIN client_key_map k ON k.raw_client_id = d.id"""

STRINGIFY_ATTRIBUTES_SQL = """
SELECT id, report_dt, row_update_dtime, loading_id,
  CAST(client_income_amt AS VARCHAR) AS client_income_amt, CAST(oi_total_amt AS VARCHAR) AS oi_total_amt,
  CAST(act_pl_os_rub_amt AS VARCHAR) AS act_pl_os_rub_amt, CAST(payroll_client_nflag AS VARCHAR) AS payroll_client_nflag,
  CAST(inf_payroll_rub_amt AS VARCHAR) AS inf_payroll_rub_amt, CAST(legal_entity_amt AS VARCHAR) AS legal_entity_amt,
  CAST(inc_avg_risk_rub_amt AS VARCHAR) AS inc_avg_risk_rub_amt, CAST(otf_loan_rub_amt AS VARCHAR) AS otf_loan_rub_amt,
  CAST(otf_fee_rub_amt AS VARCHAR) AS otf_fee_rub_amt, CAST(inf_transfer_rub_amt AS VARCHAR) AS inf_transfer_rub_amt,
  CAST(cc_ever_nflag AS VARCHAR) AS cc_ever_nflag
FROM credit_cards_info"""

UNPIVOT_SQL = """
SELECT id, report_dt, row_update_dtime, loading_id, attribute_name, attribute_value FROM (
  SELECT id, report_dt, row_update_dtime, loading_id,
    CAST(onl_bank_active_1m_nfalg AS VARCHAR) AS onl_bank_active_1m_nfalg,
    CAST(auto_pay_active_qty AS VARCHAR) AS auto_pay_active_qty,
    CAST(cl_income_1m_amt AS VARCHAR) AS cl_income_1m_amt,
    CAST(dep_acc_1st_open_dt AS VARCHAR) AS dep_acc_1st_open_dt,
    CAST(wdr_cash_6m_amt AS VARCHAR) AS wdr_cash_6m_amt,
    CAST(cash_op_6m_amt AS VARCHAR) AS cash_op_6m_amt,
    CAST(cash_3m_qty AS VARCHAR) AS cash_3m_qty,
    CAST(lst_balance_amt AS VARCHAR) AS lst_balance_amt,
    CAST(card_active_1m_nflag AS VARCHAR) AS card_active_1m_nflag
  FROM deb_cards_info) w
UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (
  onl_bank_active_1m_nfalg, auto_pay_active_qty, cl_income_1m_amt, dep_acc_1st_open_dt, wdr_cash_6m_amt,
  cash_op_6m_amt, cash_3m_qty, lst_balance_amt, card_active_1m_nflag))"""

EAV_MONTHLY_SQL = "WITH " + ",".join([CLIENT_KEYS_CTE, ATTRIBUTE_IDS_CTE]) + """
SELECT k.client_id, a.attribute_id, e.report_dt, e.attribute_value, CAST(2 AS INTEGER) AS source_id,
       e.row_update_dtime, e.loading_id AS row_loading_id, e.row_hash_val
FROM (
  SELECT * FROM (
    SELECT id, report_dt, row_update_dtime, loading_id, row_hash_val,
      CAST(client_income_amt AS VARCHAR) AS client_income_amt, CAST(oi_total_amt AS VARCHAR) AS oi_total_amt,
      CAST(act_pl_os_rub_amt AS VARCHAR) AS act_pl_os_rub_amt,
      CAST(payroll_client_nflag AS VARCHAR) AS payroll_client_nflag,
      CAST(inf_payroll_rub_amt AS VARCHAR) AS inf_payroll_rub_amt,
      CAST(legal_entity_amt AS VARCHAR) AS legal_entity_amt,
      CAST(inc_avg_risk_rub_amt AS VARCHAR) AS inc_avg_risk_rub_amt,
      CAST(otf_loan_rub_amt AS VARCHAR) AS otf_loan_rub_amt, CAST(otf_fee_rub_amt AS VARCHAR) AS otf_fee_rub_amt,
      CAST(inf_transfer_rub_amt AS VARCHAR) AS inf_transfer_rub_amt, CAST(cc_ever_nflag AS VARCHAR) AS cc_ever_nflag
    FROM credit_cards_info) w
  UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (
    client_income_amt, oi_total_amt, act_pl_os_rub_amt, payroll_client_nflag, inf_payroll_rub_amt,
    legal_entity_amt, inc_avg_risk_rub_amt, otf_loan_rub_amt, otf_fee_rub_amt, inf_transfer_rub_amt,
    cc_ever_nflag))) e
JOIN client_keys k ON k.raw_client_id = e.id
JOIN attribute_ids a ON a.attribute_name = e.attribute_name"""

EAV_DAILY_SQL = "WITH " + ",".join([CLIENT_KEYS_CTE, ATTRIBUTE_IDS_CTE]) + """
SELECT k.client_id, a.attribute_id, e.attribute_value, e.row_actual_from, e.row_actual_to,
       CAST(1 AS INTEGER) AS source_id, e.row_update_dtime, e.loading_id AS row_loading_id, e.row_hash_val
FROM (
  SELECT * FROM (
    SELECT id, row_actual_from, row_actual_to, row_update_dtime, loading_id, row_hash_val,
      CAST(srv_mb_nflag AS VARCHAR) AS srv_mb_nflag, cc_stoplist,
      CAST(lne_tot_debt_int_ovrd_rub_amt AS VARCHAR) AS lne_tot_debt_int_ovrd_rub_amt,
      CAST(lne_tot_debt_ovrd_rub_amt AS VARCHAR) AS lne_tot_debt_ovrd_rub_amt
    FROM client_cards_daily) w
  UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (
    srv_mb_nflag, cc_stoplist, lne_tot_debt_int_ovrd_rub_amt, lne_tot_debt_ovrd_rub_amt))) e
JOIN client_keys k ON k.raw_client_id = e.id
JOIN attribute_ids a ON a.attribute_name = e.attribute_name"""

ATTRIBUTE_IDS_SQL = "WITH " + ATTRIBUTE_IDS_CTE + "\nSELECT attribute_name, CAST(source_id AS INTEGER) AS source_id, attribute_id FROM attribute_ids"

# Business type by name suffix, first match wins, case-sensitive.
TYPE_LABEL_EXPR = """CASE
    WHEN ends_with({n}, '_dt') OR ends_with({n}, '_from') OR ends_with({n}, '_to') THEN 'DATE'
    WHEN ends_with({n}, '_amt') THEN 'DECIMAL'
    WHEN ends_with({n}, '_nflag') OR ends_with({n}, '_nfalg') OR ends_with({n}, '_qty') THEN 'INT'
    ELSE 'STRING' END"""

INFER_ATTRIBUTE_TYPE_SQL = """
SELECT attribute_name, """ + TYPE_LABEL_EXPR.format(n="attribute_name") + """ AS data_type
FROM (SELECT unnest(attribute_columns) AS attribute_name FROM source_registry
      UNION SELECT attribute_name FROM attribute_changes) n
WHERE attribute_name IS NOT NULL"""

INCREMENTAL_ATTRIBUTE_IDS_SQL = "WITH " + ATTRIBUTE_IDS_CTE + """,
adds AS (SELECT * FROM attribute_changes
         WHERE action = 'add' AND attribute_name NOT IN (SELECT attribute_name FROM attribute_ids)),
first_add AS (SELECT attribute_name, min(effective_date) AS first_date FROM adds GROUP BY attribute_name),
first_source AS (
  SELECT f.attribute_name, f.first_date, min(a.source_id) AS source_id
  FROM first_add f JOIN adds a ON a.attribute_name = f.attribute_name AND a.effective_date = f.first_date
  GROUP BY f.attribute_name, f.first_date)
SELECT attribute_name, attribute_id, CAST(source_id AS INTEGER) AS source_id FROM attribute_ids
UNION ALL
SELECT attribute_name,
  CAST((SELECT max(attribute_id) FROM attribute_ids) + row_number() OVER (ORDER BY first_date, attribute_name) AS INTEGER),
  CAST(source_id AS INTEGER)
FROM first_source"""

LOOKUP_ATTRIBUTE_ID_SQL = "WITH " + ATTRIBUTE_IDS_CTE + """
SELECT c.change_id, c.source_id, c.attribute_name, a.attribute_id
FROM attribute_changes c LEFT JOIN attribute_ids a ON a.attribute_name = c.attribute_name"""

LOOKUP_STRICT_SQL = "WITH " + ATTRIBUTE_IDS_CTE + """,
source_rows AS (
  SELECT 1 AS source_id, count(*) AS n FROM client_cards_daily
  UNION ALL SELECT 2, count(*) FROM credit_cards_info
  UNION ALL SELECT 3, count(*) FROM deb_cards_info)
SELECT a.attribute_name, a.attribute_id, s.n AS cell_count
FROM attribute_ids a JOIN source_rows s ON s.source_id = a.source_id"""

DEDUP_KEEP_LAST_SQL = "WITH " + WINNERS_CTE + "\nSELECT * FROM credit_won"

SCAN_SOURCE_SLICES_SQL = """
SELECT * FROM client_cards_daily WHERE row_actual_to IN ('2025-03-31', '9999-12-31')"""

PREVIEW_SLICE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, row_update_dtime NULLS FIRST, loading_id NULLS FIRST,
         row_hash_val NULLS FIRST, client_income_amt NULLS FIRST, cc_ever_nflag NULLS FIRST) AS INTEGER) AS position,
       id, report_dt, row_update_dtime, loading_id, row_hash_val, client_income_amt, cc_ever_nflag
FROM credit_cards_info WHERE report_dt = '2025-03-31'
ORDER BY position LIMIT 20"""

SLICE_COUNTS_SQL = """
SELECT 'client_cards_daily' AS source_name, row_actual_to AS slice_date, count(*) AS row_count, 10 AS column_count
FROM client_cards_daily GROUP BY row_actual_to
UNION ALL
SELECT 'credit_cards_info', report_dt, count(*), 16 FROM credit_cards_info GROUP BY report_dt
UNION ALL
SELECT 'deb_cards_info', report_dt, count(*), 14 FROM deb_cards_info GROUP BY report_dt"""

TYPED_VALUES_SQL = with_facts("""
SELECT m.client_id, m.attribute_id, m.report_dt, t.data_type,
  CASE WHEN t.data_type = 'INT' THEN TRY_CAST(m.attribute_value AS BIGINT) END AS value_int,
  CASE WHEN t.data_type = 'DECIMAL' THEN TRY_CAST(m.attribute_value AS DECIMAL(18,2)) END AS value_decimal,
  CASE WHEN t.data_type = 'DATE' THEN TRY_CAST(m.attribute_value AS DATE) END AS value_date,
  CASE WHEN t.data_type = 'STRING' THEN m.attribute_value END AS value_text
FROM monthly_scd1 m
JOIN (SELECT attribute_id, """ + TYPE_LABEL_EXPR.format(n="attribute_name") + """ AS data_type FROM attribute_ids) t
  ON t.attribute_id = m.attribute_id""")

# ---------------------------------------------------------------- catalogs and log

DIM_SOURCES_SQL = """
SELECT CAST(source_id AS INTEGER) AS source_id, source_name, source_description, update_frequency,
       TIMESTAMP '2025-07-01 00:00:00' AS row_create_dtime, TIMESTAMP '2025-07-01 00:00:00' AS row_update_dtime,
       TIMESTAMP '2023-01-01 00:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
FROM source_registry"""

DIM_ATTRIBUTES_SQL = "WITH " + ATTRIBUTE_IDS_CTE + """
SELECT a.attribute_id, a.attribute_name, 'Attribute ' || a.attribute_name AS attribute_description,
       """ + TYPE_LABEL_EXPR.format(n="a.attribute_name") + """ AS data_type,
       CAST(a.source_id AS INTEGER) AS source_id, r.update_frequency,
       TIMESTAMP '2025-07-01 00:00:00' AS row_create_dtime, TIMESTAMP '2025-07-01 00:00:00' AS row_update_dtime
FROM attribute_ids a JOIN source_registry r ON r.source_id = a.source_id"""

SLICES_CTE = """
slices AS (
  SELECT 1 AS source_id, row_actual_to AS source_report_dt, count(*) AS rows_loaded
  FROM client_cards_daily GROUP BY row_actual_to
  UNION ALL SELECT 2, report_dt, count(*) FROM credit_cards_info GROUP BY report_dt
  UNION ALL SELECT 3, report_dt, count(*) FROM deb_cards_info GROUP BY report_dt
)"""

LOAD_LOG_SQL = "WITH " + SLICES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY s.source_id, s.source_report_dt) AS BIGINT) AS load_id,
       CAST(s.source_id AS INTEGER) AS source_id, s.source_report_dt,
       TIMESTAMP '2025-07-01 00:00:00' AS load_start_dtime, TIMESTAMP '2025-07-01 00:00:00' AS load_end_dtime,
       r.target_table, 'success' AS load_status, s.rows_loaded, CAST(NULL AS VARCHAR) AS error_message
FROM slices s JOIN source_registry r ON r.source_id = s.source_id"""

BUILD_WAREHOUSE_SQL = with_facts(""",
slice_count AS (SELECT count(*) AS n FROM (
  SELECT DISTINCT row_actual_to FROM client_cards_daily) a)
SELECT 'dim_sources' AS table_name, (SELECT count(*) FROM source_registry) AS row_count
UNION ALL SELECT 'dim_attributes', (SELECT count(*) FROM attribute_ids)
UNION ALL SELECT 'client_monthly_attrs_scd1', (SELECT count(*) FROM monthly_scd1)
UNION ALL SELECT 'client_daily_attrs_scd2', (SELECT count(*) FROM daily_scd2)
UNION ALL SELECT 'load_log', (SELECT count(*) FROM (
  SELECT DISTINCT 1, row_actual_to FROM client_cards_daily
  UNION ALL SELECT DISTINCT 2, report_dt FROM credit_cards_info
  UNION ALL SELECT DISTINCT 3, report_dt FROM deb_cards_info) s)""".replace(",\nslice_count AS (SELECT count(*) AS n FROM (\n  SELECT DISTINCT row_actual_to FROM client_cards_daily) a)", ""))

RELOAD_MONTHLY_PARTITION_SQL = with_facts("SELECT * FROM monthly_scd1 WHERE report_dt = '2025-03-31'")

# ---------------------------------------------------------------- reads of the fact tables

MONTHLY_LATEST_VALUES_SQL = with_facts("""
SELECT client_id, attribute_id, max(report_dt) AS report_dt, arg_max_null(attribute_value, report_dt) AS attribute_value
FROM monthly_scd1 GROUP BY client_id, attribute_id""")

CLIENT_SNAPSHOT_AS_OF_SQL = with_facts("""
SELECT client_id, attribute_id, arg_max_null(attribute_value, row_actual_from) AS attribute_value,
       max(row_actual_from) AS value_date
FROM daily_scd2 WHERE row_actual_from <= '2025-04-15' AND '2025-04-15' <= row_actual_to
GROUP BY client_id, attribute_id
UNION ALL
SELECT client_id, attribute_id, arg_max_null(attribute_value, report_dt), max(report_dt)
FROM monthly_scd1 WHERE report_dt <= '2025-04-15'
GROUP BY client_id, attribute_id""")

EAV_AS_OF_SQL = with_facts("""
SELECT * FROM daily_scd2 WHERE row_actual_from <= '2025-03-15' AND '2025-03-15' <= row_actual_to""")

SNAPSHOT_DIFF_BETWEEN_DATES_SQL = with_facts(""",
at_a AS (SELECT client_id, attribute_id, arg_max_null(attribute_value, row_actual_from) AS v FROM daily_scd2
         WHERE row_actual_from <= '2025-03-01' AND '2025-03-01' <= row_actual_to GROUP BY ALL),
at_b AS (SELECT client_id, attribute_id, arg_max_null(attribute_value, row_actual_from) AS v FROM daily_scd2
         WHERE row_actual_from <= '2025-06-01' AND '2025-06-01' <= row_actual_to GROUP BY ALL)
SELECT coalesce(a.client_id, b.client_id) AS client_id, coalesce(a.attribute_id, b.attribute_id) AS attribute_id,
       a.v AS value_at_a, b.v AS value_at_b, a.client_id IS NOT NULL AS present_at_a,
       b.client_id IS NOT NULL AS present_at_b
FROM at_a a FULL OUTER JOIN at_b b ON a.client_id = b.client_id AND a.attribute_id = b.attribute_id
WHERE a.client_id IS NULL OR b.client_id IS NULL OR a.v IS DISTINCT FROM b.v""")

SCD2_APPLY_CHANGES_SQL = with_facts(""",
marked AS (
  SELECT *, lag(attribute_value) OVER w AS prev, row_number() OVER w AS rn
  FROM daily_scd2 WHERE TRY_CAST(row_actual_from AS DATE) IS NOT NULL
  WINDOW w AS (PARTITION BY client_id, attribute_id ORDER BY row_actual_from)),
openers AS (SELECT * FROM marked WHERE rn = 1 OR attribute_value IS DISTINCT FROM prev)
SELECT client_id, attribute_id, attribute_value, row_actual_from,
  coalesce(strftime(CAST(lead(row_actual_from) OVER (PARTITION BY client_id, attribute_id ORDER BY row_actual_from)
    AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d'), '9999-12-31') AS row_actual_to
FROM openers""")

SCD2_COMPACT_INTERVALS_SQL = with_facts(""",
marked AS (
  SELECT *, TRY_CAST(row_actual_from AS DATE) AS f, TRY_CAST(row_actual_to AS DATE) AS t FROM daily_scd2),
flagged AS (
  SELECT *, (f IS NOT NULL AND t IS NOT NULL AND t >= f) AS ok FROM marked),
linked AS (
  SELECT *, coalesce(ok AND lag(ok) OVER w AND f = lag(t) OVER w + INTERVAL 1 DAY
                     AND attribute_value IS NOT DISTINCT FROM lag(attribute_value) OVER w, false) AS joins
  FROM flagged WINDOW w AS (PARTITION BY client_id, attribute_id ORDER BY row_actual_from)),
runs AS (
  SELECT *, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (PARTITION BY client_id, attribute_id
    ORDER BY row_actual_from ROWS UNBOUNDED PRECEDING) AS run FROM linked)
SELECT client_id, attribute_id, arg_min_null(attribute_value, row_actual_from) AS attribute_value,
       min(row_actual_from) AS row_actual_from, arg_max_null(row_actual_to, row_actual_from) AS row_actual_to,
       CAST(count(*) AS INTEGER) AS merged_rows
FROM runs GROUP BY client_id, attribute_id, run""")

MONTHLY_VALUE_CHANGES_SQL = with_facts(""",
marked AS (
  SELECT *, lag(report_dt) OVER w AS prev_dt, lag(attribute_value) OVER w AS previous_value
  FROM monthly_scd1 WINDOW w AS (PARTITION BY client_id, attribute_id ORDER BY report_dt))
SELECT client_id, attribute_id, report_dt, previous_value, attribute_value FROM marked
WHERE CAST(prev_dt AS DATE) = CAST(date_trunc('month', CAST(report_dt AS DATE)) - INTERVAL 1 DAY AS DATE)
  AND attribute_value IS DISTINCT FROM previous_value""")

MONTHLY_TO_SCD2_SQL = with_facts(""",
linked AS (
  SELECT *, coalesce(CAST(report_dt AS DATE) = last_day(CAST(lag(report_dt) OVER w AS DATE) + INTERVAL 1 MONTH)
                     AND attribute_value IS NOT DISTINCT FROM lag(attribute_value) OVER w, false) AS joins
  FROM monthly_scd1 WINDOW w AS (PARTITION BY client_id, attribute_id ORDER BY report_dt)),
runs AS (
  SELECT *, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (PARTITION BY client_id, attribute_id
    ORDER BY report_dt ROWS UNBOUNDED PRECEDING) AS run FROM linked)
SELECT client_id, attribute_id, arg_min_null(attribute_value, report_dt) AS attribute_value,
       min(report_dt) AS first_report_dt, max(report_dt) AS last_report_dt, CAST(count(*) AS INTEGER) AS months
FROM runs GROUP BY client_id, attribute_id, run""")

ATTRIBUTE_CHANGE_COUNTS_SQL = with_facts("""
SELECT attribute_id, substr(row_actual_from, 1, 7) AS start_month, count(*) AS interval_count,
       count(DISTINCT client_id) AS client_count
FROM daily_scd2 GROUP BY ALL""")

ATTRIBUTE_PROFILE_SQL = with_facts(""",
cells AS (SELECT attribute_id, attribute_value FROM monthly_scd1
          UNION ALL SELECT attribute_id, attribute_value FROM daily_scd2),
typed AS (
  SELECT c.*, """ + TYPE_LABEL_EXPR.format(n="a.attribute_name") + """ AS data_type
  FROM cells c JOIN attribute_ids a ON a.attribute_id = c.attribute_id)
SELECT attribute_id, count(*) AS cells, count(*) - count(attribute_value) AS null_cells,
  count(DISTINCT attribute_value) AS distinct_values,
  min(CASE WHEN data_type IN ('DECIMAL', 'INT') THEN TRY_CAST(attribute_value AS DECIMAL(18,2)) END) AS min_value,
  max(CASE WHEN data_type IN ('DECIMAL', 'INT') THEN TRY_CAST(attribute_value AS DECIMAL(18,2)) END) AS max_value
FROM typed GROUP BY attribute_id""")

PIVOT_EAV_TO_WIDE_SQL = with_facts(""",
named AS (SELECT m.*, a.attribute_name FROM monthly_scd1 m JOIN attribute_ids a ON a.attribute_id = m.attribute_id)
SELECT client_id, report_dt,
""" + ",\n".join(f"  max(attribute_value) FILTER (WHERE attribute_name = '{n}') AS {n}" for n in (
    "client_income_amt", "oi_total_amt", "act_pl_os_rub_amt", "payroll_client_nflag", "inf_payroll_rub_amt",
    "legal_entity_amt", "inc_avg_risk_rub_amt", "otf_loan_rub_amt", "otf_fee_rub_amt", "inf_transfer_rub_amt",
    "cc_ever_nflag", "onl_bank_active_1m_nfalg", "auto_pay_active_qty", "cl_income_1m_amt", "dep_acc_1st_open_dt",
    "wdr_cash_6m_amt", "cash_op_6m_amt", "cash_3m_qty", "lst_balance_amt", "card_active_1m_nflag")) + """
FROM named GROUP BY client_id, report_dt""")

POINT_IN_TIME_JOIN_SQL = "WITH " + WINNERS_CTE + """
SELECT c.id, c.report_dt, c.client_income_amt,
       arg_max_null(d.cc_stoplist, d.row_actual_from) AS cc_stoplist, max(d.row_actual_from) AS stoplist_from
FROM credit_won c
LEFT JOIN daily_won d ON d.id = c.id AND d.row_actual_from <= c.report_dt AND c.report_dt <= d.row_actual_to
GROUP BY c.id, c.report_dt, c.client_income_amt"""

INTERVAL_GAP_OVERLAP_REPORT_SQL = "WITH " + WINNERS_CTE + """,
dated AS (
  SELECT id AS raw_client_id, row_actual_from, row_actual_to,
         TRY_CAST(row_actual_from AS DATE) AS f, TRY_CAST(row_actual_to AS DATE) AS t
  FROM daily_won WHERE TRY_CAST(row_actual_from AS DATE) IS NOT NULL AND TRY_CAST(row_actual_to AS DATE) IS NOT NULL),
paired AS (
  SELECT *, lead(row_actual_from) OVER (PARTITION BY raw_client_id ORDER BY row_actual_from) AS next_actual_from
  FROM dated WHERE t >= f),
issues AS (
  SELECT raw_client_id, row_actual_from, row_actual_to, next_actual_from,
    CASE WHEN CAST(next_actual_from AS DATE) <= t THEN 'overlap'
         WHEN CAST(next_actual_from AS DATE) > t + INTERVAL 1 DAY THEN 'gap' END AS issue
  FROM paired)
SELECT * FROM issues WHERE issue IS NOT NULL
UNION ALL
SELECT raw_client_id, row_actual_from, row_actual_to, CAST(NULL AS VARCHAR), 'reversed' FROM dated WHERE t < f"""

SCD1_UPSERT_SQL = "WITH " + ",".join([CLIENT_KEYS_CTE, ATTRIBUTE_IDS_CTE]) + """,
credit AS (SELECT *, loading_id % 100 = 1 AS first_send FROM credit_cards_info),
won AS (
  SELECT * FROM credit
  QUALIFY row_number() OVER (PARTITION BY first_send, id, report_dt
    ORDER BY row_update_dtime DESC, loading_id DESC, row_hash_val DESC NULLS LAST,
      client_income_amt DESC NULLS LAST, oi_total_amt DESC NULLS LAST, act_pl_os_rub_amt DESC NULLS LAST,
      payroll_client_nflag DESC NULLS LAST, inf_payroll_rub_amt DESC NULLS LAST, legal_entity_amt DESC NULLS LAST,
      inc_avg_risk_rub_amt DESC NULLS LAST, otf_loan_rub_amt DESC NULLS LAST, otf_fee_rub_amt DESC NULLS LAST,
      inf_transfer_rub_amt DESC NULLS LAST, cc_ever_nflag DESC NULLS LAST) = 1),
eav AS (
  SELECT * FROM (
    SELECT first_send, id, report_dt, row_update_dtime, loading_id, row_hash_val,
      CAST(client_income_amt AS VARCHAR) AS client_income_amt, CAST(oi_total_amt AS VARCHAR) AS oi_total_amt,
      CAST(act_pl_os_rub_amt AS VARCHAR) AS act_pl_os_rub_amt,
      CAST(payroll_client_nflag AS VARCHAR) AS payroll_client_nflag,
      CAST(inf_payroll_rub_amt AS VARCHAR) AS inf_payroll_rub_amt,
      CAST(legal_entity_amt AS VARCHAR) AS legal_entity_amt,
      CAST(inc_avg_risk_rub_amt AS VARCHAR) AS inc_avg_risk_rub_amt,
      CAST(otf_loan_rub_amt AS VARCHAR) AS otf_loan_rub_amt, CAST(otf_fee_rub_amt AS VARCHAR) AS otf_fee_rub_amt,
      CAST(inf_transfer_rub_amt AS VARCHAR) AS inf_transfer_rub_amt, CAST(cc_ever_nflag AS VARCHAR) AS cc_ever_nflag
    FROM won) w
  UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (
    client_income_amt, oi_total_amt, act_pl_os_rub_amt, payroll_client_nflag, inf_payroll_rub_amt,
    legal_entity_amt, inc_avg_risk_rub_amt, otf_loan_rub_amt, otf_fee_rub_amt, inf_transfer_rub_amt,
    cc_ever_nflag))),
rows AS (
  SELECT e.first_send, k.client_id, a.attribute_id, e.report_dt, e.attribute_value, CAST(2 AS INTEGER) AS source_id,
         e.row_update_dtime, e.loading_id AS row_loading_id, e.row_hash_val
  FROM eav e JOIN client_keys k ON k.raw_client_id = e.id JOIN attribute_ids a ON a.attribute_name = e.attribute_name)
SELECT client_id, attribute_id, report_dt, attribute_value, source_id, row_update_dtime, row_loading_id, row_hash_val
FROM rows u WHERE NOT first_send
UNION ALL
SELECT client_id, attribute_id, report_dt, attribute_value, source_id, row_update_dtime, row_loading_id, row_hash_val
FROM rows t WHERE first_send AND NOT EXISTS (
  SELECT 1 FROM rows u WHERE NOT u.first_send AND u.client_id = t.client_id AND u.attribute_id = t.attribute_id
    AND u.report_dt = t.report_dt)"""

INCREMENTAL_MONTHLY_LOAD_SQL = with_facts(""",
extended AS (""" + INCREMENTAL_CLIENT_KEYS_SQL.replace("WITH ids AS", "WITH ids2 AS").replace("FROM ids ", "FROM ids2 ")
    .replace("new_ids AS", "new_ids2 AS").replace("FROM new_ids", "FROM new_ids2") + """)
SELECT x.client_id, e.attribute_id, e.report_dt, e.attribute_value, e.source_id, e.row_update_dtime,
       e.row_loading_id, e.row_hash_val
FROM monthly_scd1 e JOIN client_keys k ON k.client_id = e.client_id
JOIN extended x ON x.raw_client_id = k.raw_client_id""")

# ---------------------------------------------------------------- reports on the raw tables

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'client_cards_daily' AS table_name, 'id,row_actual_from' AS key_columns,
       coalesce(id, '') || '|' || coalesce(row_actual_from, '') AS key_value, count(*) AS row_count
FROM client_cards_daily GROUP BY id, row_actual_from HAVING count(*) > 1
UNION ALL
SELECT 'credit_cards_info', 'id,report_dt', coalesce(id, '') || '|' || coalesce(report_dt, ''), count(*)
FROM credit_cards_info GROUP BY id, report_dt HAVING count(*) > 1
UNION ALL
SELECT 'deb_cards_info', 'id,report_dt', coalesce(id, '') || '|' || coalesce(report_dt, ''), count(*)
FROM deb_cards_info GROUP BY id, report_dt HAVING count(*) > 1
UNION ALL
SELECT 'client_key_map', 'raw_client_id', coalesce(raw_client_id, ''), count(*)
FROM client_key_map GROUP BY raw_client_id HAVING count(*) > 1
UNION ALL
SELECT 'client_key_map', 'client_id', coalesce(CAST(client_id AS VARCHAR), ''), count(*)
FROM client_key_map GROUP BY client_id HAVING count(*) > 1
UNION ALL
SELECT 'source_registry', 'source_id', coalesce(CAST(source_id AS VARCHAR), ''), count(*)
FROM source_registry GROUP BY source_id HAVING count(*) > 1
UNION ALL
SELECT 'attribute_changes', 'change_id', coalesce(CAST(change_id AS VARCHAR), ''), count(*)
FROM attribute_changes GROUP BY change_id HAVING count(*) > 1
UNION ALL
SELECT 'load_journal', 'load_id', coalesce(CAST(load_id AS VARCHAR), ''), count(*)
FROM load_journal GROUP BY load_id HAVING count(*) > 1"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'attribute_changes.source_id' AS child, 'source_registry.source_id' AS parent,
       CAST(source_id AS VARCHAR) AS value, count(*) AS row_count
FROM attribute_changes WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM source_registry)
GROUP BY source_id
UNION ALL
SELECT 'load_journal.source_id', 'source_registry.source_id', CAST(source_id AS VARCHAR), count(*)
FROM load_journal WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM source_registry)
GROUP BY source_id
UNION ALL
SELECT 'client_cards_daily.id', 'client_key_map.raw_client_id', id, count(*)
FROM client_cards_daily WHERE id IS NOT NULL AND id NOT IN (SELECT raw_client_id FROM client_key_map) GROUP BY id
UNION ALL
SELECT 'credit_cards_info.id', 'client_key_map.raw_client_id', id, count(*)
FROM credit_cards_info WHERE id IS NOT NULL AND id NOT IN (SELECT raw_client_id FROM client_key_map) GROUP BY id
UNION ALL
SELECT 'deb_cards_info.id', 'client_key_map.raw_client_id', id, count(*)
FROM deb_cards_info WHERE id IS NOT NULL AND id NOT IN (SELECT raw_client_id FROM client_key_map) GROUP BY id"""

RECONCILE_LOAD_JOURNAL_SQL = "WITH " + SLICES_CTE + """,
ok AS (
  SELECT source_id, source_report_dt, arg_max_null(rows_loaded, load_id) AS journal_rows
  FROM load_journal WHERE load_status = 'success' AND source_id IN (SELECT source_id FROM source_registry)
  GROUP BY source_id, source_report_dt)
SELECT CAST(o.source_id AS INTEGER) AS source_id, o.source_report_dt, o.journal_rows,
       coalesce(s.rows_loaded, 0) AS current_rows, coalesce(s.rows_loaded, 0) - o.journal_rows AS difference
FROM ok o LEFT JOIN slices s ON s.source_id = o.source_id AND s.source_report_dt = o.source_report_dt"""

SOURCE_FRESHNESS_SQL = "WITH " + SLICES_CTE + """,
done AS (SELECT DISTINCT source_id, source_report_dt FROM load_journal WHERE load_status = 'success')
SELECT CAST(r.source_id AS INTEGER) AS source_id, r.source_name,
  (SELECT max(source_report_dt) FROM slices s WHERE s.source_id = r.source_id
     AND source_report_dt <> '9999-12-31') AS latest_data_slice,
  (SELECT max(source_report_dt) FROM done d WHERE d.source_id = r.source_id
     AND source_report_dt <> '9999-12-31') AS latest_loaded_slice,
  (SELECT count(*) FROM slices s WHERE s.source_id = r.source_id AND NOT EXISTS (
     SELECT 1 FROM done d WHERE d.source_id = s.source_id AND d.source_report_dt = s.source_report_dt))
     AS pending_slices
FROM source_registry r"""

LATE_ROWS_REPORT_SQL = """
WITH periods AS (
  SELECT 'client_cards_daily' AS source_name, row_actual_to AS slice_date, row_update_dtime,
         TRY_CAST(CASE WHEN row_actual_to = '9999-12-31' THEN row_actual_from ELSE row_actual_to END AS DATE) AS p
  FROM client_cards_daily
  UNION ALL SELECT 'credit_cards_info', report_dt, row_update_dtime, TRY_CAST(report_dt AS DATE) FROM credit_cards_info
  UNION ALL SELECT 'deb_cards_info', report_dt, row_update_dtime, TRY_CAST(report_dt AS DATE) FROM deb_cards_info),
delays AS (SELECT *, CAST(row_update_dtime AS DATE) - p AS d FROM periods WHERE p IS NOT NULL)
SELECT source_name, slice_date, count(*) AS row_count, count(*) FILTER (WHERE d > 7) AS late_rows,
       CAST(max(d) AS INTEGER) AS max_delay_days
FROM delays GROUP BY source_name, slice_date"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'client_cards_daily' AS source_name, id, row_actual_from AS period, row_update_dtime, loading_id,
       count(*) AS copies
FROM client_cards_daily
GROUP BY id, row_update_dtime, loading_id, row_hash_val, row_actual_from, row_actual_to, srv_mb_nflag, cc_stoplist,
  lne_tot_debt_int_ovrd_rub_amt, lne_tot_debt_ovrd_rub_amt HAVING count(*) > 1
UNION ALL
SELECT 'credit_cards_info', id, report_dt, row_update_dtime, loading_id, count(*) FROM (
  SELECT * FROM credit_cards_info) c
GROUP BY id, row_update_dtime, loading_id, row_hash_val, report_dt, client_income_amt, oi_total_amt,
  act_pl_os_rub_amt, payroll_client_nflag, inf_payroll_rub_amt, legal_entity_amt, inc_avg_risk_rub_amt,
  otf_loan_rub_amt, otf_fee_rub_amt, inf_transfer_rub_amt, cc_ever_nflag HAVING count(*) > 1
UNION ALL
SELECT 'deb_cards_info', id, report_dt, row_update_dtime, loading_id, count(*) FROM deb_cards_info
GROUP BY id, row_update_dtime, loading_id, row_hash_val, report_dt, onl_bank_active_1m_nfalg, auto_pay_active_qty,
  cl_income_1m_amt, dep_acc_1st_open_dt, wdr_cash_6m_amt, cash_op_6m_amt, cash_3m_qty, lst_balance_amt,
  card_active_1m_nflag HAVING count(*) > 1"""

TOP_CLIENTS_BY_ROWS_SQL = """
WITH counts AS (
  SELECT id AS raw_client_id, count(*) AS row_count FROM (
    SELECT id FROM client_cards_daily UNION ALL SELECT id FROM credit_cards_info
    UNION ALL SELECT id FROM deb_cards_info) u GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, raw_client_id) AS INTEGER) AS rank, raw_client_id, row_count
FROM counts ORDER BY rank LIMIT 10"""

VALIDATE_REGISTRY_SQL = """
SELECT CAST(NULL AS INTEGER) AS source_id, CAST(NULL AS VARCHAR) AS problem, CAST(NULL AS VARCHAR) AS detail
WHERE false"""

VALIDATE_SOURCE_ROWS_SQL = """
WITH daily AS (
  SELECT id, row_actual_from, row_actual_to, row_update_dtime, loading_id,
         CASE WHEN regexp_full_match(row_actual_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(row_actual_from AS DATE) END AS f,
         CASE WHEN regexp_full_match(row_actual_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(row_actual_to AS DATE) END AS t
  FROM client_cards_daily),
monthly AS (
  SELECT 'credit_cards_info' AS source_name, id, report_dt, row_update_dtime, loading_id FROM credit_cards_info
  UNION ALL SELECT 'deb_cards_info', id, report_dt, row_update_dtime, loading_id FROM deb_cards_info),
m AS (SELECT *, CASE WHEN regexp_full_match(report_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(report_dt AS DATE) END AS d FROM monthly)
SELECT 'client_cards_daily' AS source_name, id, row_actual_from AS period_from, row_actual_to AS period_to,
       row_update_dtime, loading_id, 'null_id' AS problem
FROM daily WHERE id IS NULL
UNION ALL SELECT 'client_cards_daily', id, row_actual_from, row_actual_to, row_update_dtime, loading_id, 'bad_date'
FROM daily WHERE f IS NULL OR t IS NULL
UNION ALL SELECT 'client_cards_daily', id, row_actual_from, row_actual_to, row_update_dtime, loading_id,
  'reversed_interval' FROM daily WHERE t < f
UNION ALL SELECT source_name, id, report_dt, CAST(NULL AS VARCHAR), row_update_dtime, loading_id, 'null_id'
FROM m WHERE id IS NULL
UNION ALL SELECT source_name, id, report_dt, CAST(NULL AS VARCHAR), row_update_dtime, loading_id, 'bad_date'
FROM m WHERE d IS NULL
UNION ALL SELECT source_name, id, report_dt, CAST(NULL AS VARCHAR), row_update_dtime, loading_id, 'not_month_end'
FROM m WHERE d IS NOT NULL AND d <> last_day(d)"""

RESTART_PENDING_SLICES_SQL = "WITH " + SLICES_CTE + """,
done AS (SELECT DISTINCT source_id, source_report_dt FROM load_journal
         WHERE load_status = 'success' AND source_id IN (SELECT source_id FROM source_registry)),
pending AS (SELECT s.* FROM slices s WHERE NOT EXISTS (
  SELECT 1 FROM done d WHERE d.source_id = s.source_id AND d.source_report_dt = s.source_report_dt))
SELECT CAST((SELECT max(load_id) FROM load_journal) + row_number() OVER (ORDER BY p.source_id, p.source_report_dt)
         AS BIGINT) AS load_id,
       CAST(p.source_id AS INTEGER) AS source_id, p.source_report_dt, r.target_table, 'success' AS load_status,
       p.rows_loaded, CAST(NULL AS VARCHAR) AS error_message
FROM pending p JOIN source_registry r ON r.source_id = p.source_id"""

NULL_RATE_BY_SLICE_SQL = """
WITH d AS (
  SELECT 'client_cards_daily' AS source_name, row_actual_to AS slice_date, count(*) AS row_count,
    count(*) - count(srv_mb_nflag) AS srv_mb_nflag, count(*) - count(cc_stoplist) AS cc_stoplist,
    count(*) - count(lne_tot_debt_int_ovrd_rub_amt) AS lne_tot_debt_int_ovrd_rub_amt,
    count(*) - count(lne_tot_debt_ovrd_rub_amt) AS lne_tot_debt_ovrd_rub_amt
  FROM client_cards_daily GROUP BY row_actual_to),
c AS (
  SELECT 'credit_cards_info' AS source_name, report_dt AS slice_date, count(*) AS row_count,
    count(*) - count(client_income_amt) AS client_income_amt, count(*) - count(oi_total_amt) AS oi_total_amt,
    count(*) - count(act_pl_os_rub_amt) AS act_pl_os_rub_amt,
    count(*) - count(payroll_client_nflag) AS payroll_client_nflag,
    count(*) - count(inf_payroll_rub_amt) AS inf_payroll_rub_amt, count(*) - count(legal_entity_amt) AS legal_entity_amt,
    count(*) - count(inc_avg_risk_rub_amt) AS inc_avg_risk_rub_amt, count(*) - count(otf_loan_rub_amt) AS otf_loan_rub_amt,
    count(*) - count(otf_fee_rub_amt) AS otf_fee_rub_amt, count(*) - count(inf_transfer_rub_amt) AS inf_transfer_rub_amt,
    count(*) - count(cc_ever_nflag) AS cc_ever_nflag
  FROM credit_cards_info GROUP BY report_dt),
b AS (
  SELECT 'deb_cards_info' AS source_name, report_dt AS slice_date, count(*) AS row_count,
    count(*) - count(onl_bank_active_1m_nfalg) AS onl_bank_active_1m_nfalg,
    count(*) - count(auto_pay_active_qty) AS auto_pay_active_qty, count(*) - count(cl_income_1m_amt) AS cl_income_1m_amt,
    count(*) - count(dep_acc_1st_open_dt) AS dep_acc_1st_open_dt, count(*) - count(wdr_cash_6m_amt) AS wdr_cash_6m_amt,
    count(*) - count(cash_op_6m_amt) AS cash_op_6m_amt, count(*) - count(cash_3m_qty) AS cash_3m_qty,
    count(*) - count(lst_balance_amt) AS lst_balance_amt, count(*) - count(card_active_1m_nflag) AS card_active_1m_nflag
  FROM deb_cards_info GROUP BY report_dt),
u AS (
  SELECT source_name, slice_date, row_count, attribute_name, null_count FROM d
    UNPIVOT (null_count FOR attribute_name IN (srv_mb_nflag, cc_stoplist, lne_tot_debt_int_ovrd_rub_amt,
      lne_tot_debt_ovrd_rub_amt))
  UNION ALL
  SELECT source_name, slice_date, row_count, attribute_name, null_count FROM c
    UNPIVOT (null_count FOR attribute_name IN (client_income_amt, oi_total_amt, act_pl_os_rub_amt,
      payroll_client_nflag, inf_payroll_rub_amt, legal_entity_amt, inc_avg_risk_rub_amt, otf_loan_rub_amt,
      otf_fee_rub_amt, inf_transfer_rub_amt, cc_ever_nflag))
  UNION ALL
  SELECT source_name, slice_date, row_count, attribute_name, null_count FROM b
    UNPIVOT (null_count FOR attribute_name IN (onl_bank_active_1m_nfalg, auto_pay_active_qty, cl_income_1m_amt,
      dep_acc_1st_open_dt, wdr_cash_6m_amt, cash_op_6m_amt, cash_3m_qty, lst_balance_amt, card_active_1m_nflag)))
SELECT source_name, slice_date, attribute_name, row_count, null_count,
       CAST(null_count AS DOUBLE) / row_count AS null_share
FROM u"""

ATTRIBUTE_VALUE_DRIFT_SQL = with_facts(""",
marked AS (
  SELECT *, lag(report_dt) OVER w AS prev_dt, lag(attribute_value) OVER w AS prev_value
  FROM monthly_scd1 WINDOW w AS (PARTITION BY client_id, attribute_id ORDER BY report_dt)),
compared AS (
  SELECT * FROM marked
  WHERE CAST(prev_dt AS DATE) = CAST(date_trunc('month', CAST(report_dt AS DATE)) - INTERVAL 1 DAY AS DATE))
SELECT attribute_id, report_dt, count(*) AS compared_clients,
       count(*) FILTER (WHERE attribute_value IS DISTINCT FROM prev_value) AS changed_clients,
       CAST(count(*) FILTER (WHERE attribute_value IS DISTINCT FROM prev_value) AS DOUBLE) / count(*)
         AS changed_share
FROM compared GROUP BY attribute_id, report_dt""")
