"""DuckDB statements of what the jobs of ``client_history`` return, written by listing
every day, over the raw tables registered as views."""

_WINNERS = """
daily AS (SELECT * FROM client_cards_daily QUALIFY row_number() OVER (PARTITION BY id, row_actual_from ORDER BY row_actual_to DESC,
    row_update_dtime DESC, loading_id DESC, row_hash_val DESC NULLS LAST, {rest}) = 1),
days AS (SELECT d.*, strftime(x, '%Y-%m-%d') AS day FROM daily d, LATERAL (SELECT unnest(generate_series(CAST(row_actual_from AS TIMESTAMP),
    least(CAST(row_actual_to AS TIMESTAMP), TIMESTAMP '2025-08-15'), INTERVAL 1 DAY)) AS x) WHERE row_actual_from <= row_actual_to
    QUALIFY row_number() OVER (PARTITION BY id, x ORDER BY row_actual_from DESC) = 1)"""
# remaining ties are broken as the jobs break them, by the rest of the row
_DAYS = _WINNERS.format(rest="srv_mb_nflag DESC NULLS LAST, cc_stoplist DESC NULLS LAST, lne_tot_debt_int_ovrd_rub_amt DESC NULLS LAST, "
                             "lne_tot_debt_ovrd_rub_amt DESC NULLS LAST")
_LAST = "row_number() OVER (PARTITION BY id, report_dt ORDER BY row_update_dtime DESC, loading_id DESC, row_hash_val DESC NULLS LAST) = 1"
_CREDIT = ["client_income_amt", "oi_total_amt", "act_pl_os_rub_amt", "payroll_client_nflag", "inf_payroll_rub_amt", "legal_entity_amt",
           "inc_avg_risk_rub_amt", "otf_loan_rub_amt", "otf_fee_rub_amt", "inf_transfer_rub_amt", "cc_ever_nflag"]
_DEBIT = ["onl_bank_active_1m_nfalg", "auto_pay_active_qty", "cl_income_1m_amt", "dep_acc_1st_open_dt", "wdr_cash_6m_amt", "cash_op_6m_amt",
          "cash_3m_qty", "lst_balance_amt", "card_active_1m_nflag"]
_DAILY = ["srv_mb_nflag", "cc_stoplist", "lne_tot_debt_int_ovrd_rub_amt", "lne_tot_debt_ovrd_rub_amt"]


def _won(table: str, where: str = "true") -> str:
    return f"(SELECT * FROM {table} WHERE {where} QUALIFY {_LAST})"


EVENTS_AS_OF_ATTRIBUTES_SQL = f"""
WITH {_DAYS}
SELECT event_id, e.id, event_dtime, event_type, event_amt, {', '.join(_DAILY)}, row_actual_from
FROM client_events e LEFT JOIN days d ON d.id = e.id AND d.day = strftime(event_dtime, '%Y-%m-%d')"""

CLIENT_MONTH_RISK_PROFILE_SQL = f"""
WITH {_DAYS}, months AS (SELECT coalesce(c.id, d.id) AS id, coalesce(c.report_dt, d.report_dt) AS report_dt, client_income_amt, lst_balance_amt
    FROM {_won('credit_cards_info')} c FULL JOIN {_won('deb_cards_info')} d ON c.id = d.id AND c.report_dt = d.report_dt)
SELECT m.id, m.report_dt, any_value(client_income_amt), any_value(lst_balance_amt), CAST(count(day) AS INT),
    CAST(count(*) FILTER (lne_tot_debt_ovrd_rub_amt > 0) AS INT), max(lne_tot_debt_ovrd_rub_amt) FILTER (lne_tot_debt_ovrd_rub_amt > 0)
FROM months m LEFT JOIN days d ON d.id = m.id AND day BETWEEN left(m.report_dt, 8) || '01' AND m.report_dt GROUP BY m.id, m.report_dt"""

_DECIDED = "(CAST(left(report_dt, 8) || '01' AS TIMESTAMP) + INTERVAL 1 MONTH + INTERVAL 10 DAY)"
DECISION_DAY_PROFILES_SQL = f"""
WITH {_DAYS}, months AS (SELECT coalesce(c.id, d.id) AS id, coalesce(c.report_dt, d.report_dt) AS report_dt, {', '.join(_CREDIT + _DEBIT)}
    FROM {_won('credit_cards_info', 'row_update_dtime < ' + _DECIDED)} c
    FULL JOIN {_won('deb_cards_info', 'row_update_dtime < ' + _DECIDED)} d ON c.id = d.id AND c.report_dt = d.report_dt),
outcome AS (SELECT m.id, m.report_dt, max(CASE WHEN lne_tot_debt_ovrd_rub_amt > 0 THEN 1 ELSE 0 END) AS was_overdue FROM months m
    JOIN days d ON d.id = m.id AND CAST(day AS TIMESTAMP) BETWEEN {_DECIDED} AND {_DECIDED} + INTERVAL 29 DAY
    WHERE {_DECIDED} + INTERVAL 29 DAY <= TIMESTAMP '2025-06-30' GROUP BY m.id, m.report_dt)
SELECT m.*, was_overdue FROM months m LEFT JOIN outcome o ON o.id = m.id AND o.report_dt = m.report_dt"""

_ROLL_DAYS = _WINNERS.format(rest="lne_tot_debt_ovrd_rub_amt DESC NULLS LAST")
OVERDUE_ROLL_RATES_SQL = f"""
WITH {_ROLL_DAYS}, late AS (SELECT id, CAST(day AS DATE) AS day, CAST(day AS DATE) - CAST(row_number() OVER (PARTITION BY id ORDER BY day) AS INT) AS run
    FROM days WHERE lne_tot_debt_ovrd_rub_amt > 0), past AS (SELECT id, day, row_number() OVER (PARTITION BY id, run ORDER BY day) AS n FROM late),
bands AS (SELECT d.id, CAST(d.day AS DATE) AS day, CASE WHEN n IS NULL THEN '0' WHEN n <= 30 THEN '1-30' WHEN n <= 60 THEN '31-60' WHEN n <= 90 THEN '61-90'
    ELSE '91+' END AS band FROM days d LEFT JOIN past p ON p.id = d.id AND p.day = CAST(d.day AS DATE)
    WHERE CAST(d.day AS DATE) = last_day(CAST(d.day AS DATE)) AND d.day BETWEEN '2025-01-31' AND '2025-06-30')
SELECT strftime(a.day, '%Y-%m-%d'), a.band, b.band, count(*), count(*) / sum(count(*)) OVER (PARTITION BY a.day, a.band)
FROM bands a JOIN bands b ON a.id = b.id AND b.day = last_day(a.day + 1) GROUP BY a.day, a.band, b.band"""

# days up to the middle of August stand for open ends
_ALL = _DAILY + _CREDIT + _DEBIT
CLIENT_TIMELINE_SQL = f"""
WITH {_DAYS}, calendar AS (SELECT x AS day FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(x)),
credit AS (SELECT strftime(day, '%Y-%m-%d') AS day, c.* FROM {_won('credit_cards_info')} c JOIN calendar ON strftime(last_day(day), '%Y-%m-%d') = report_dt),
debit AS (SELECT strftime(day, '%Y-%m-%d') AS day, c.* FROM {_won('deb_cards_info')} c JOIN calendar ON strftime(last_day(day), '%Y-%m-%d') = report_dt),
every AS (SELECT coalesce(a.id, b.id, c.id) AS id, coalesce(a.day, b.day, c.day) AS day, {', '.join(_ALL)} FROM days a
    FULL JOIN credit b ON a.id = b.id AND a.day = b.day FULL JOIN debit c ON coalesce(a.id, b.id) = c.id AND coalesce(a.day, b.day) = c.day),
runs AS (SELECT *, CAST(day AS DATE) - CAST(row_number() OVER (PARTITION BY id, {', '.join(_ALL)} ORDER BY day) AS INT) AS run FROM every)
SELECT id, min(day), CASE WHEN max(day) = '2025-08-15' THEN '9999-12-31' ELSE max(day) END, {', '.join(_ALL)}
FROM runs GROUP BY id, run, {', '.join(_ALL)}"""


def _restated(source_id: int, table: str, columns: list[str]) -> str:
    order = "{0}row_update_dtime{1}, {0}loading_id{1}, {0}row_hash_val{1}"
    text = lambda c: f"strftime({{0}}.{c}, '%Y-%m-%d')" if c.endswith("_dt") else f"CAST({{0}}.{c} AS VARCHAR)"
    ends = {k: f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id, report_dt ORDER BY {order.format('', direction)}) = 1"
            for k, direction in (("a", " ASC NULLS FIRST"), ("b", " DESC NULLS LAST"))}
    return " UNION ALL ".join(
        f"SELECT {source_id}, a.id, a.report_dt, '{c}', {text(c).format('a')}, {text(c).format('b')}, a.row_update_dtime, b.row_update_dtime "
        f"FROM ({ends['a']}) a JOIN ({ends['b']}) b ON a.id = b.id AND a.report_dt = b.report_dt AND a.{c} IS DISTINCT FROM b.{c} "
        f"AND (a.row_update_dtime, a.loading_id, coalesce(a.row_hash_val, '')) <> (b.row_update_dtime, b.loading_id, coalesce(b.row_hash_val, ''))"
        for c in columns)


RESTATED_MONTHLY_VALUES_SQL = f"{_restated(2, 'credit_cards_info', _CREDIT)} UNION ALL {_restated(3, 'deb_cards_info', _DEBIT)}"
