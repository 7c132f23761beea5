"""The pipeline restated as DuckDB SQL, for independent checks of the reports.

Each report module keeps, beside a report whose result plain SQL can state, a
``<REPORT>_SQL`` constant: a query over the landed tables (registered as views
under their own names) that restates the report from scratch. The tests run
both and compare. The restatements share common table expressions, assembled
here from named fragments (claims typing, directory, lookups, crosswalk,
warehouse, events, panel), so every query restates the whole chain it depends on.
"""

from __future__ import annotations

from rxtide.functions.names import SALT_TOKENS

# Unicode white space as RE2 sees it (ASCII \s plus separators and NEL).
_WS = r"[\s\pZ\x{85}]"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _dbl(col: str) -> str:
    t = _trim(col)
    return f"(CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _int(col: str) -> str:
    return f"TRY_CAST(round({_dbl(col)}) AS BIGINT)"


def _pad(part: str, width: int) -> str:
    return f"(CASE WHEN length({part}) >= {width} THEN {part} ELSE lpad({part}, {width}, '0') END)"


def canonical_sql(col: str) -> str:
    salts = "|".join(SALT_TOKENS)
    text = f"regexp_replace(lower({col}), '^{_WS}+|{_WS}+$', '', 'g')"
    parts = f"list_filter(string_split_regex({text}, '{_WS}*(;|,|/| and ){_WS}*'), lambda p: p <> '')"
    cleaned = (f"list_transform({parts}, lambda p: regexp_replace(regexp_replace(p, '{_WS}+', ' ', 'g'), "
               f"'( ({salts}))+$', ''))")
    return f"array_to_string(list_sort(list_distinct({cleaned})), '; ')"


def _json_object(col: str) -> str:
    return f"coalesce(TRY(json_valid({col}) AND json_type({col}) = 'OBJECT'), false)"


# ------------------------------------------------------------------ claims
TYPED = f"""
typed AS (
  SELECT utilization_type, state, ndc, labeler_code, product_code, package_size,
    CAST({_trim('CAST(year AS VARCHAR)')} AS INTEGER) AS year,
    CAST({_int('quarter')} AS INTEGER) AS quarter,
    suppression_used = 'true' AS suppressed,
    product_name,
    {_dbl('units_reimbursed')} AS units_reimbursed,
    {_int('number_of_prescriptions')} AS number_of_prescriptions,
    {_dbl('total_amount_reimbursed')} AS total_amount_reimbursed,
    {_dbl('medicaid_amount_reimbursed')} AS medicaid_amount_reimbursed,
    {_dbl('non_medicaid_amount_reimbursed')} AS non_medicaid_amount_reimbursed,
    number_of_prescriptions AS _raw_rx, total_amount_reimbursed AS _raw_total_amt
  FROM drug_claims),
flagged AS (
  SELECT *, coalesce(suppressed, false)
         OR (number_of_prescriptions IS NOT NULL AND total_amount_reimbursed IS NOT NULL) AS _ok
  FROM typed),
staged AS (
  SELECT utilization_type, state, ndc, labeler_code, product_code, package_size, year, quarter,
    suppressed, product_name, units_reimbursed, number_of_prescriptions, total_amount_reimbursed,
    medicaid_amount_reimbursed, non_medicaid_amount_reimbursed
  FROM flagged WHERE _ok),
quarantine AS (
  SELECT utilization_type, state, ndc, labeler_code, product_code, package_size, year, quarter,
    suppressed, product_name, units_reimbursed, number_of_prescriptions, total_amount_reimbursed,
    medicaid_amount_reimbursed, non_medicaid_amount_reimbursed, _raw_rx, _raw_total_amt
  FROM flagged WHERE NOT _ok),
visible AS (SELECT * FROM staged WHERE suppressed = false)"""

# --------------------------------------------------------------- directory
DIRECTORY = f"""
dir_raw AS (SELECT *, string_split(product_ndc, '-') AS _parts FROM ndc_listings),
directory AS (
  SELECT CASE WHEN len(_parts) = 2 THEN {_pad('_parts[1]', 5)} || {_pad('_parts[2]', 4)} END AS ndc9,
    product_ndc AS product_ndc_raw,
    nullif(lower(generic_name), '') AS generic_name,
    nullif(lower(brand_name), '') AS brand_name,
    nullif(array_to_string(list_transform(active_ingredients, lambda x: coalesce(lower(x.name), '')), '; '), '')
      AS active_ingredients,
    nullif(array_to_string(list_transform(active_ingredients, lambda x: coalesce(x.strength, '')), '; '), '')
      AS strengths,
    dosage_form,
    nullif(array_to_string(route, '; '), '') AS route,
    product_type, marketing_start_date AS marketing_start, marketing_end_date AS marketing_end,
    labeler_name, marketing_category, application_number
  FROM dir_raw),
dir_keys AS (SELECT DISTINCT ndc9 FROM directory WHERE ndc9 IS NOT NULL)"""

APPROVALS = rf"""
approvals AS (
  SELECT lower(regexp_replace("Ingredient", '^{_WS}+|{_WS}+$', '', 'g')) AS ingredient,
    "DF_Route" AS df_route, "Trade_Name" AS trade_name, "Applicant" AS applicant,
    "Strength" AS strength, "Appl_Type" AS appl_type, "Appl_No" AS appl_no,
    "Product_No" AS product_no, "TE_Code" AS te_code,
    CAST(try_strptime("Approval_Date", '%b %-d, %Y') AS DATE) AS approval_date,
    "RLD" AS rld, "RS" AS rs, "Type" AS type
  FROM drug_approvals)"""

# ------------------------------------------------------------------ lookups
LOOKUPS = f"""
status_parsed AS (
  SELECT ndc11,
    CASE WHEN {_json_object('body')} THEN TRY(json_extract_string(body, '$.ndcStatus.status'))
         ELSE 'QUERY_FAILED' END AS status,
    CASE WHEN {_json_object('body')} THEN TRY(json_extract_string(body, '$.ndcStatus.active')) END AS active,
    CASE WHEN {_json_object('body')} THEN nullif(TRY(json_extract_string(body, '$.ndcStatus.rxcui')), '') END
      AS rxcui,
    CASE WHEN {_json_object('body')} THEN nullif(TRY(json_extract_string(body, '$.ndcStatus.conceptName')), '') END
      AS concept_name
  FROM ndc_status_replies),
per_code AS (
  SELECT substr(ndc, 1, 9) AS ndc9, ndc, sum(number_of_prescriptions) AS rx
  FROM visible GROUP BY 1, 2),
worklist AS (
  SELECT ndc9, ndc AS ndc11, CAST(rx AS BIGINT) AS rx FROM (
    SELECT *, row_number() OVER (PARTITION BY ndc9 ORDER BY rx DESC NULLS LAST, ndc) AS _rn
    FROM per_code WHERE ndc9 NOT IN (SELECT ndc9 FROM dir_keys)) WHERE _rn = 1),
history AS (
  SELECT w.ndc9, w.ndc11 AS ndc11_queried, s.status, s.active, s.rxcui, s.concept_name
  FROM worklist w JOIN status_parsed s ON s.ndc11 = w.ndc11),
related_raw AS (
  SELECT rxcui, {_json_object('body')} AS _ok,
    TRY(from_json(body, '{{"relatedGroup": {{"conceptGroup": [{{"tty": "VARCHAR",
      "conceptProperties": [{{"name": "VARCHAR"}}]}}]}}}}').relatedGroup.conceptGroup) AS _groups
  FROM ingredient_replies),
related_parsed AS (
  SELECT rxcui,
    CASE WHEN _ok THEN nullif(array_to_string(list_sort(list_distinct(list_filter(flatten(
      list_transform(list_filter(coalesce(_groups, []), lambda g: g.tty = 'IN'),
                     lambda g: list_transform(coalesce(g.conceptProperties, []), lambda p: lower(p.name)))),
      lambda n: n IS NOT NULL AND n <> ''))), '; '), '') END AS ingredient,
    NOT _ok AS failed
  FROM related_raw)"""

CROSSWALK = f"""
dir_dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ndc9 ORDER BY generic_name IS NULL,
      marketing_start DESC NULLS LAST, product_ndc_raw NULLS LAST, generic_name NULLS LAST,
      brand_name NULLS LAST, dosage_form NULLS LAST, route NULLS LAST,
      marketing_category NULLS LAST, application_number NULLS LAST, labeler_name NULLS LAST,
      marketing_end NULLS LAST) AS _rn
    FROM directory WHERE ndc9 IS NOT NULL) WHERE _rn = 1),
hist_ok AS (SELECT ndc9, rxcui, concept_name FROM history WHERE rxcui IS NOT NULL),
crosswalk AS (
  SELECT coalesce(d.ndc9, h.ndc9) AS ndc9,
    coalesce(d.generic_name, h.concept_name) AS drug_name,
    d.brand_name, d.dosage_form, d.route, h.rxcui, d.marketing_category, d.application_number,
    CASE WHEN starts_with(upper(d.marketing_category), 'ANDA') THEN 'generic'
         WHEN starts_with(upper(d.marketing_category), 'NDA')
           OR starts_with(upper(d.marketing_category), 'BLA') THEN 'brand'
         WHEN starts_with(h.concept_name, 'ANDA') THEN 'generic'
         WHEN starts_with(h.concept_name, 'NDA') THEN 'brand'
         ELSE 'other' END AS brand_generic,
    CASE WHEN d.ndc9 IS NOT NULL THEN 'fda' ELSE 'rxnav' END AS source
  FROM dir_dedup d FULL OUTER JOIN hist_ok h ON d.ndc9 = h.ndc9),
concepts AS (
  SELECT w.rxcui, r.ingredient FROM
    (SELECT DISTINCT rxcui FROM crosswalk WHERE source = 'rxnav' AND rxcui IS NOT NULL) w
  JOIN related_parsed r ON r.rxcui = w.rxcui),
enriched AS (
  SELECT x.*, CASE WHEN x.source = 'rxnav' AND c.ingredient IS NOT NULL THEN c.ingredient
                   ELSE nullif({canonical_sql('x.drug_name')}, '') END AS ingredient
  FROM crosswalk x LEFT JOIN concepts c ON x.source = 'rxnav' AND x.rxcui = c.rxcui)"""

WAREHOUSE = """
dim AS (SELECT DISTINCT md5(ingredient) AS drug_key, ingredient FROM enriched WHERE ingredient IS NOT NULL),
fact AS (
  SELECT s.state, md5(e.ingredient) AS drug_key, s.year, s.quarter,
    CAST(sum(CASE WHEN s.suppressed = false THEN s.number_of_prescriptions END) AS BIGINT) AS prescriptions,
    sum(CASE WHEN s.suppressed = false THEN s.total_amount_reimbursed END) AS amount_reimbursed,
    CAST(count(*) FILTER (WHERE s.suppressed) AS BIGINT) AS n_suppressed_rows,
    CAST(count(DISTINCT s.ndc) AS BIGINT) AS n_ndc11_codes
  FROM staged s JOIN enriched e ON substr(s.ndc, 1, 9) = e.ndc9
  WHERE e.ingredient IS NOT NULL AND s.quarter IS NOT NULL
  GROUP BY 1, 2, 3, 4),
fact_ing AS (
  SELECT f.*, d.ingredient, CAST((f.year - 2018) * 4 + f.quarter - 1 AS INTEGER) AS quarter_idx
  FROM fact f JOIN dim d USING (drug_key))"""

EVENTS = f"""
cand_agg AS (
  SELECT ingredient,
    min(approval_date) FILTER (WHERE appl_type = 'A') AS first_generic_approval,
    min(approval_date) FILTER (WHERE appl_type = 'N') AS first_brand_approval,
    CAST(count_if(appl_type = 'N') AS BIGINT) AS n_brand_products
  FROM approvals WHERE ingredient IS NOT NULL GROUP BY ingredient),
candidates AS (
  SELECT *, CAST((year(first_generic_approval) - 2018) * 4 + quarter(first_generic_approval) - 1 AS INTEGER)
    AS loe_quarter_idx
  FROM cand_agg
  WHERE first_generic_approval BETWEEN DATE '2019-01-01' AND DATE '2022-12-31'
    AND first_brand_approval < DATE '2019-01-01'),
totals AS (
  SELECT ingredient, year, quarter, CAST((year - 2018) * 4 + quarter - 1 AS INTEGER) AS quarter_idx,
    CAST(sum(prescriptions) AS BIGINT) AS rx, sum(amount_reimbursed) AS amt
  FROM fact_ing GROUP BY 1, 2, 3),
ev_join AS (
  SELECT c.ingredient AS event, {canonical_sql('c.ingredient')} AS ingredient_norm, c.loe_quarter_idx,
    t.quarter_idx, t.rx, t.amt, CAST(t.quarter_idx - c.loe_quarter_idx AS INTEGER) AS t
  FROM candidates c JOIN totals t ON t.ingredient = {canonical_sql('c.ingredient')}
  WHERE t.quarter_idx - c.loe_quarter_idx BETWEEN -8 AND 8),
ev_pre AS (
  SELECT event, count(*) FILTER (WHERE t BETWEEN -4 AND -1) AS pre_rows,
    avg(rx) FILTER (WHERE t BETWEEN -4 AND -1) AS pre_rx,
    sum(amt) FILTER (WHERE t BETWEEN -4 AND -1)
      / nullif(sum(rx) FILTER (WHERE t BETWEEN -4 AND -1), 0) AS pre_price
  FROM ev_join GROUP BY event),
approval_panel AS (
  SELECT j.event, j.ingredient_norm, j.t, j.quarter_idx, j.rx, j.amt,
    j.amt / nullif(CAST(j.rx AS DOUBLE), 0) AS cost_per_rx,
    j.amt / nullif(CAST(j.rx AS DOUBLE), 0) / p.pre_price AS price_index, j.loe_quarter_idx
  FROM ev_join j JOIN ev_pre p USING (event)
  WHERE p.pre_rows >= 3 AND p.pre_rx >= 10000 AND p.pre_price > 0 AND isfinite(p.pre_price)),
cand_mol AS (SELECT DISTINCT {canonical_sql('ingredient')} AS ingredient FROM candidates),
shares AS (
  SELECT e.ingredient, CAST((v.year - 2018) * 4 + v.quarter - 1 AS INTEGER) AS quarter_idx,
    CAST(sum(v.number_of_prescriptions) AS BIGINT) AS rx, sum(v.total_amount_reimbursed) AS amt,
    CAST(coalesce(sum(v.number_of_prescriptions) FILTER (WHERE e.brand_generic = 'generic'), 0) AS BIGINT)
      AS rx_generic,
    CAST(coalesce(sum(v.number_of_prescriptions) FILTER (WHERE e.brand_generic = 'brand'), 0) AS BIGINT)
      AS rx_brand
  FROM visible v JOIN enriched e ON substr(v.ndc, 1, 9) = e.ndc9
  WHERE v.quarter IS NOT NULL AND e.ingredient IN (SELECT ingredient FROM cand_mol)
  GROUP BY 1, 2),
shares_x AS (SELECT *, rx_generic / nullif(CAST(rx AS DOUBLE), 0) AS generic_share FROM shares),
entries AS (
  SELECT ingredient, CAST(min(quarter_idx) FILTER (WHERE generic_share >= 0.1) AS INTEGER) AS entry_q
  FROM shares_x GROUP BY ingredient),
entries_x AS (
  SELECT *, CASE WHEN entry_q IS NULL THEN 'unlaunched'
                 WHEN entry_q BETWEEN 4 AND 19 THEN 'launched' ELSE 'neither' END AS cohort
  FROM entries),
en_join AS (
  SELECT s.*, x.entry_q, CAST(s.quarter_idx - x.entry_q AS INTEGER) AS t
  FROM shares_x s JOIN entries_x x USING (ingredient) WHERE x.cohort = 'launched'),
en_pre AS (
  SELECT ingredient, avg(rx) FILTER (WHERE t BETWEEN -4 AND -1) AS pre_rx,
    sum(amt) FILTER (WHERE t BETWEEN -4 AND -1)
      / nullif(sum(rx) FILTER (WHERE t BETWEEN -4 AND -1), 0) AS pre_price
  FROM en_join GROUP BY ingredient),
entry_panel AS (
  SELECT j.ingredient, j.quarter_idx, j.t, j.rx, j.amt, j.rx_generic, j.rx_brand, j.generic_share,
    j.amt / nullif(CAST(j.rx AS DOUBLE), 0) / p.pre_price AS price_index, j.entry_q
  FROM en_join j JOIN en_pre p USING (ingredient)
  WHERE p.pre_rx >= 10000 AND p.pre_price > 0 AND isfinite(p.pre_price)),
entry_fitted AS (
  SELECT ingredient, any_value(entry_q) AS entry_quarter_idx FROM entry_panel
  WHERE t >= 0 AND price_index IS NOT NULL GROUP BY ingredient HAVING count(*) >= 4)"""

PANEL = """
mol_rank AS (
  SELECT ingredient FROM (SELECT ingredient, sum(prescriptions) AS total FROM fact_ing GROUP BY ingredient)
  ORDER BY total DESC NULLS LAST, ingredient LIMIT 500),
top_panel AS (
  SELECT state, ingredient, year, quarter, quarter_idx, prescriptions, n_suppressed_rows
  FROM fact_ing WHERE ingredient IN (SELECT ingredient FROM mol_rank)),
kept AS (
  SELECT state, ingredient FROM top_panel GROUP BY 1, 2 HAVING count(prescriptions) >= 16),
spine AS (
  SELECT k.state, k.ingredient, CAST(q.range AS INTEGER) AS quarter_idx
  FROM kept k, range(0, 24) q),
complete AS (
  SELECT s.state, s.ingredient, s.quarter_idx, CAST(2018 + s.quarter_idx // 4 AS INTEGER) AS year,
    CAST(s.quarter_idx % 4 + 1 AS INTEGER) AS quarter, p.prescriptions, p.n_suppressed_rows
  FROM spine s LEFT JOIN top_panel p USING (state, ingredient, quarter_idx)),
ylog AS (SELECT *, CASE WHEN prescriptions > -1 THEN ln(1 + prescriptions) END AS y FROM complete),
lagged AS (
  SELECT *,
    lag(y, 1) OVER w AS y_lag1, lag(y, 2) OVER w AS y_lag2, lag(y, 3) OVER w AS y_lag3,
    lag(y, 4) OVER w AS y_lag4, lag(y, 8) OVER w AS y_lag8,
    CASE WHEN count(y) OVER r = 4 THEN avg(y) OVER r END AS y_rollmean4,
    CASE WHEN count(y) OVER r = 4 THEN stddev_samp(y) OVER r END AS y_rollstd4,
    CAST(year = 2020 AND quarter IN (1, 2) AS INTEGER) AS covid_shock,
    CAST(quarter = 2 AS INTEGER) AS q2, CAST(quarter = 3 AS INTEGER) AS q3,
    CAST(quarter = 4 AS INTEGER) AS q4,
    CAST(CASE WHEN quarter_idx BETWEEN 20 AND 23 THEN quarter_idx - 20 ELSE -1 END AS INTEGER) AS fold
  FROM ylog
  WINDOW w AS (PARTITION BY state, ingredient ORDER BY quarter_idx),
         r AS (PARTITION BY state, ingredient ORDER BY quarter_idx ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)),
panel AS (
  SELECT l.*, CAST(f.entry_quarter_idx AS INTEGER) AS entry_q,
    CAST(CASE WHEN f.entry_quarter_idx IS NOT NULL AND l.quarter_idx >= f.entry_quarter_idx THEN 1 ELSE 0 END
         AS INTEGER) AS generic_entry_occurred,
    CAST(CASE WHEN f.entry_quarter_idx IS NOT NULL THEN greatest(l.quarter_idx - f.entry_quarter_idx, 0)
         ELSE 0 END AS INTEGER) AS quarters_since_entry
  FROM lagged l LEFT JOIN entry_fitted f USING (ingredient)),
naive AS (
  SELECT state, ingredient, quarter_idx, fold, prescriptions,
    CAST(lag(prescriptions, 1) OVER (PARTITION BY state, ingredient ORDER BY quarter_idx) AS DOUBLE) AS y_pred
  FROM panel QUALIFY fold >= 0),
snaive AS (
  SELECT state, ingredient, quarter_idx, fold, prescriptions,
    CAST(lag(prescriptions, 4) OVER (PARTITION BY state, ingredient ORDER BY quarter_idx) AS DOUBLE) AS y_pred
  FROM panel QUALIFY fold >= 0),
scales AS (
  SELECT state, ingredient, avg(d) AS mase_scale FROM (
    SELECT state, ingredient, quarter_idx,
      abs(prescriptions - lag(prescriptions, 4) OVER (PARTITION BY state, ingredient ORDER BY quarter_idx)) AS d
    FROM panel) WHERE quarter_idx BETWEEN 4 AND 19 GROUP BY 1, 2),
preds AS (
  SELECT 'naive' AS model, * FROM naive UNION ALL SELECT 'seasonal_naive' AS model, * FROM snaive),
backtest AS (
  SELECT p.model, p.fold, p.state, p.ingredient, p.quarter_idx, p.prescriptions, p.y_pred, s.mase_scale,
    abs(p.prescriptions - p.y_pred) / nullif(s.mase_scale, 0) AS ase
  FROM preds p LEFT JOIN scales s USING (state, ingredient)
  WHERE p.prescriptions IS NOT NULL AND p.y_pred IS NOT NULL)"""

_ALL = ",".join([TYPED, DIRECTORY, APPROVALS, LOOKUPS, CROSSWALK, WAREHOUSE, EVENTS, PANEL])


def chain_sql(select: str, ctes: str = "") -> str:
    """The shared CTE chain, optional extra CTEs, then the report's SELECT."""
    return "WITH" + _ALL + ("," + ctes if ctes else "") + "\n" + select


PANEL_COLUMNS = """state, ingredient, quarter_idx, year, quarter, prescriptions, n_suppressed_rows, y,
  y_lag1, y_lag2, y_lag3, y_lag4, y_lag8, y_rollmean4, y_rollstd4, covid_shock, q2, q3, q4, fold,
  entry_q, generic_entry_occurred, quarters_since_entry"""
