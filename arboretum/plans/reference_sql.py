"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the stored tables, registered as
views under their table names. The test suite runs them in DuckDB and
compares their rows with the Spark jobs'. They restate each job's rules
independently in SQL; nothing here is used by the jobs themselves.
"""

from __future__ import annotations

from arboretum.schema import FIELD_NAMES, NOMINAL, NUMERIC, STRING_FIELDS

_EDGES = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, {_EDGES}, '', 'g')"


def _label(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN {t} LIKE '%.' THEN substr({t}, 1, length({t}) - 1) ELSE {t} END)"


def _clean_select(source: str = "respondents") -> str:
    cols = []
    for c in ["person_id", "household_id", "state_code", "dataset"] + FIELD_NAMES + ["interviewed_at"]:
        if c == "income":
            cols.append(f"{_label(c)} AS {c}")
        elif c in STRING_FIELDS:
            cols.append(f"{_trim(c)} AS {c}")
        else:
            cols.append(c)
    where = " AND ".join([f"{c} IS NOT NULL" for c in FIELD_NAMES] + [f"strpos({c}, '?') = 0" for c in STRING_FIELDS])
    return f"SELECT {', '.join(cols)} FROM {source} WHERE {where}"


CLEAN_ROWS = _clean_select()
_WITH_CLEAN = f"WITH clean AS ({CLEAN_ROWS})\n"
_WITH_TRAIN = f"WITH clean AS ({CLEAN_ROWS}), train AS (SELECT * FROM clean WHERE dataset = 'train')\n"

_INT_FIELDS = [("age", 1), ("fnlwgt", 3), ("education_num", 5), ("capital_gain", 11),
               ("capital_loss", 12), ("hours_per_week", 13)]


def _ok_int(f: str) -> str:
    return f"coalesce(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL, false)"


_BAD_FIELD = "CASE " + " ".join(f"WHEN NOT {_ok_int(f'fields[{i}]')} THEN '{n}'" for n, i in _INT_FIELDS) + " END"

PARSED_LINES = f"""
SELECT *, known AND reason IS NULL AS parsed FROM (
  SELECT *, CASE WHEN len(fields) < 15 THEN 'too_few_fields'
                 WHEN bad_field IS NOT NULL THEN 'bad_integer' END AS reason,
         CASE WHEN len(fields) >= 15 THEN bad_field END AS field_name
  FROM (
    SELECT *, {_BAD_FIELD} AS bad_field FROM (
      SELECT line_id, file_name, line_no, value,
             strpos(value, '|1x3 Cross') = 0 AS no_banner,
             strpos(value, '|1x3 Cross') = 0 AND length(value) > 0 AS non_empty,
             strpos(value, '|1x3 Cross') = 0 AND length(value) > 0 AND strpos(value, '?') = 0 AS known,
             CASE WHEN regexp_replace(value, '(, )+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(value, '(, )+$', ''), ', ') END AS fields
      FROM census_lines)))"""
_WITH_LINES = f"WITH lines AS ({PARSED_LINES})\n"


def _record_columns(clean: bool) -> str:
    out = []
    types = {n: "INTEGER" for n in NUMERIC}
    for i, n in enumerate(FIELD_NAMES, start=1):
        f = f"fields[{i}]"
        if n in types:
            out.append(f"CAST({f} AS INTEGER) AS {n}")
        elif clean and n == "income":
            out.append(f"{_label(f)} AS {n}")
        elif clean:
            out.append(f"{_trim(f)} AS {n}")
        else:
            out.append(f"{f} AS {n}")
    return ", ".join(out)


_INGESTED = (f"SELECT line_id, CASE WHEN file_name LIKE '%.test' THEN 'test' ELSE 'train' END AS dataset, "
             f"{_record_columns(True)} FROM lines WHERE parsed")

# ------------------------------------------------------------- text lines

DROP_BANNER_LINES = "SELECT line_id, file_name, line_no, value FROM census_lines WHERE strpos(value, '|1x3 Cross') = 0"
DROP_EMPTY_LINES = "SELECT line_id, file_name, line_no, value FROM census_lines WHERE length(value) > 0"
DROP_UNKNOWN_ROWS = "SELECT line_id, file_name, line_no, value FROM census_lines WHERE strpos(value, '?') = 0"
SPLIT_FIELDS = _WITH_LINES + "SELECT line_id, fields, CAST(len(fields) AS INTEGER) AS n_fields FROM lines WHERE non_empty"
PARSE_RECORDS = _WITH_LINES + f"SELECT line_id, {_record_columns(False)} FROM lines WHERE parsed"
CLEANING_COUNTS = _WITH_LINES + """
SELECT file_name, count(*) AS n_raw, count(*) FILTER (WHERE no_banner) AS n_no_banner,
       count(*) FILTER (WHERE non_empty) AS n_non_empty, count(*) FILTER (WHERE known) AS n_known,
       count(*) FILTER (WHERE parsed) AS n_parsed
FROM lines GROUP BY file_name"""
QUARANTINE_BAD_LINES = _WITH_LINES + """
SELECT line_id, file_name, line_no, reason, field_name FROM lines WHERE known AND NOT parsed"""
FIRST_LINE_PER_FILE = _WITH_LINES + """
SELECT file_name, 'raw' AS stage, line_no, value FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS r FROM lines) WHERE r = 1
UNION ALL
SELECT file_name, 'clean' AS stage, line_no, value FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS r FROM lines WHERE parsed) WHERE r = 1"""
INGEST_CENSUS_TEXT = _WITH_LINES + _INGESTED

# ------------------------------------------------------- typed respondents

LOAD_CENSUS_TABLE = CLEAN_ROWS
NORMALIZE_LABELS = f"SELECT income AS raw_income, {_label('income')} AS income, count(*) AS n FROM respondents GROUP BY income"
TRIM_CATEGORIES = f"""
WITH pairs AS (UNPIVOT (SELECT {', '.join(STRING_FIELDS)} FROM respondents) ON {', '.join(STRING_FIELDS)}
               INTO NAME attribute VALUE value)
SELECT attribute, count(DISTINCT value) AS distinct_raw, count(DISTINCT {_trim('value')}) AS distinct_trimmed
FROM pairs GROUP BY attribute"""
PREVIEW_ROWS = _WITH_CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY person_id) AS INTEGER) AS rank, person_id, dataset, age, education,
       occupation, income FROM clean ORDER BY person_id LIMIT 20"""

# ---------------------------------------------------------------- profiles


def _long(source: str, columns: list[str], keep: str = "dataset") -> str:
    cols = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in columns)
    return (f"(UNPIVOT (SELECT {keep}, {cols} FROM {source}) ON {', '.join(columns)} "
            f"INTO NAME attribute VALUE value)")


NUMERIC_STATS = _WITH_CLEAN + " UNION ALL ".join(
    f"SELECT dataset, '{c}' AS attribute, count({c}) AS n, avg({c}) AS mean, stddev_pop({c}) AS stddev, "
    f"max({c}) AS max, min({c}) AS min FROM clean GROUP BY dataset" for c in NUMERIC)
VALUE_FREQUENCIES = _WITH_CLEAN + f"""
SELECT dataset, attribute, value, count(*) AS n FROM {_long('clean', STRING_FIELDS)} GROUP BY ALL"""
DISTINCT_COUNTS = _WITH_CLEAN + f"""
SELECT dataset, attribute, count(DISTINCT value) AS n_distinct FROM {_long('clean', STRING_FIELDS)} GROUP BY ALL"""
RANK_BY_FREQUENCY = _WITH_CLEAN + f"""
SELECT *, CAST(row_number() OVER (PARTITION BY dataset, attribute ORDER BY n DESC, value) AS INTEGER) AS rank
FROM (SELECT dataset, attribute, value, count(*) AS n FROM {_long('clean', STRING_FIELDS)} GROUP BY ALL)"""
CLASS_DISTRIBUTION = _WITH_CLEAN + """
SELECT dataset, income, count(*) AS n, count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY dataset) AS pct
FROM clean GROUP BY dataset, income"""
CLASS_SHARE_WITH_UNKNOWNS = _WITH_CLEAN + f"""
SELECT dataset, scope, income, count(*) AS n,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY dataset, scope) AS pct
FROM (SELECT dataset, 'all' AS scope, {_label('income')} AS income FROM respondents WHERE income IS NOT NULL
      UNION ALL SELECT dataset, 'known', income FROM clean)
GROUP BY dataset, scope, income"""
MISSING_VALUE_REPORT = " UNION ALL ".join(
    [f"SELECT dataset, '{c}' AS attribute, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
     + (f"count(*) FILTER (WHERE strpos({c}, '?') > 0) AS n_question, "
        f"count(*) FILTER (WHERE {c} IS NULL OR strpos({c}, '?') > 0) AS n_unknown "
        if c in STRING_FIELDS else
        f"CAST(0 AS BIGINT) AS n_question, count(*) FILTER (WHERE {c} IS NULL) AS n_unknown ")
     + "FROM respondents GROUP BY dataset" for c in FIELD_NAMES]
    + ["SELECT dataset, 'any', count(*), count(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in FIELD_NAMES)
       + "), count(*) FILTER (WHERE " + " OR ".join(f"coalesce(strpos({c}, '?') > 0, false)" for c in STRING_FIELDS)
       + "), count(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in FIELD_NAMES) + " OR "
       + " OR ".join(f"coalesce(strpos({c}, '?') > 0, false)" for c in STRING_FIELDS)
       + ") FROM respondents GROUP BY dataset"])
_FEATURE_COLS = [c for c in FIELD_NAMES if c != "income"]
DUPLICATE_CONFLICTING_INSTANCES = _WITH_CLEAN + f"""
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) FILTER (WHERE n >= 2) AS n_repeated_groups,
       coalesce(sum(n) FILTER (WHERE n >= 2), 0)::BIGINT AS n_rows_in_repeated_groups,
       count(*) FILTER (WHERE n >= 2 AND lo <> hi) AS n_conflicting_groups,
       coalesce(sum(n) FILTER (WHERE n >= 2 AND lo <> hi), 0)::BIGINT AS n_rows_in_conflicting_groups
FROM (SELECT count(*) AS n, min(income) AS lo, max(income) AS hi FROM clean GROUP BY {', '.join(_FEATURE_COLS)})"""
_WIDTHS = {"age": 5, "fnlwgt": 50000, "education_num": 1, "capital_gain": 1000, "capital_loss": 100,
           "hours_per_week": 5}
NUMERIC_HISTOGRAM = _WITH_CLEAN + " UNION ALL ".join(
    f"SELECT dataset, '{c}' AS attribute, CAST(floor({c} / {w}) * {w} AS BIGINT) AS bin_start, count(*) AS n "
    f"FROM clean GROUP BY dataset, bin_start" for c, w in _WIDTHS.items())
NUMERIC_CORRELATIONS = _WITH_TRAIN + " UNION ALL ".join(
    f"SELECT '{a}' AS attribute_a, '{b}' AS attribute_b, count(*) AS n, "
    f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN corr({a}, {b}) END AS correlation FROM train"
    for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:])
PROFILE_BY_STATE = _WITH_CLEAN + """
SELECT c.state_code, s.state_name, s.region, c.dataset, count(*) AS n,
       100.0 * avg(CASE WHEN income = '>50K' THEN 1 ELSE 0 END) AS pct_over_50k,
       avg(age) AS mean_age, avg(hours_per_week) AS mean_hours
FROM clean c LEFT JOIN survey_states s ON c.state_code = s.state_code
GROUP BY c.state_code, s.state_name, s.region, c.dataset"""
WEIGHTED_CLASS_SHARE = _WITH_CLEAN + """
SELECT dataset, count(*) AS n, sum(fnlwgt)::BIGINT AS weight_total,
       100.0 * avg(CASE WHEN income = '>50K' THEN 1 ELSE 0 END) AS pct_over_50k,
       100.0 * sum(CASE WHEN income = '>50K' THEN fnlwgt ELSE 0 END) / sum(fnlwgt) AS weighted_pct_over_50k
FROM clean GROUP BY dataset"""
WEIGHTED_TOTALS_BY_STATE = _WITH_CLEAN + """
SELECT s.state_code, s.region, s.population_16plus, count(c.state_code) AS n_rows,
       coalesce(sum(c.fnlwgt), 0)::BIGINT AS est_population,
       coalesce(sum(CASE WHEN c.income = '>50K' THEN c.fnlwgt ELSE 0 END), 0)::BIGINT AS est_over_50k,
       coalesce(sum(c.fnlwgt), 0) / s.population_16plus AS coverage
FROM survey_states s LEFT JOIN clean c ON c.state_code = s.state_code
GROUP BY s.state_code, s.region, s.population_16plus"""
CLASS_SHARE_CUBE = _WITH_TRAIN + """
SELECT CAST(grouping(sex, race, marital_status) AS INTEGER) AS level, sex, race, marital_status, count(*) AS n,
       100.0 * avg(CASE WHEN income = '>50K' THEN 1 ELSE 0 END) AS pct_over_50k
FROM train GROUP BY CUBE (sex, race, marital_status)"""
CHI_SQUARE_BY_ATTRIBUTE = _WITH_TRAIN + f"""
, cells AS (SELECT attribute, value, income, count(*) AS o FROM {_long('train', NOMINAL, 'income')} GROUP BY ALL),
  rows_ AS (SELECT attribute, value, sum(o) AS r FROM cells GROUP BY ALL),
  cols_ AS (SELECT attribute, income, sum(o) AS c FROM cells GROUP BY ALL),
  tot AS (SELECT attribute, sum(o) AS n FROM cells GROUP BY ALL),
  grid AS (SELECT r.attribute, r.value, c.income, r.r, c.c, t.n FROM rows_ r JOIN cols_ c USING (attribute)
           JOIN tot t USING (attribute))
SELECT g.attribute, count(DISTINCT g.value) AS n_values,
       (count(DISTINCT g.value) - 1) * (count(DISTINCT g.income) - 1) AS dof,
       sum(power(coalesce(o.o, 0) - g.r * g.c / g.n, 2) / (g.r * g.c / g.n)) AS chi2
FROM grid g LEFT JOIN cells o ON o.attribute = g.attribute AND o.value = g.value AND o.income = g.income
GROUP BY g.attribute"""


def _psi(ref: str, cur: str) -> str:
    return f"""
, a AS ({ref}), b AS ({cur}),
  v AS (SELECT attribute, value, coalesce(a.n, 0) AS na_, coalesce(b.n, 0) AS nb_
        FROM a FULL OUTER JOIN b USING (attribute, value)),
  t AS (SELECT attribute, sum(na_) AS na, sum(nb_) AS nb, count(*) AS k FROM v GROUP BY attribute)
SELECT attribute, t.k AS n_values,
       sum(((nb_ + 0.5) / (nb + 0.5 * k) - (na_ + 0.5) / (na + 0.5 * k))
           * ln(((nb_ + 0.5) / (nb + 0.5 * k)) / ((na_ + 0.5) / (na + 0.5 * k)))) AS psi
FROM v JOIN t USING (attribute) GROUP BY attribute, t.k"""


def _counts(source: str) -> str:
    return f"SELECT attribute, value, count(*) AS n FROM {_long(source, NOMINAL, 'person_id')} GROUP BY ALL"


TRAIN_TEST_DRIFT = (_WITH_CLEAN + ", tr AS (SELECT * FROM clean WHERE dataset = 'train'), "
                    "te AS (SELECT * FROM clean WHERE dataset = 'test')" + _psi(_counts("tr"), _counts("te")))
def _bins(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS attribute, CAST(CAST(floor({c} / {w}) * {w} AS BIGINT) AS VARCHAR) AS value, count(*) AS n "
        f"FROM {source} GROUP BY value" for c, w in _WIDTHS.items())


NUMERIC_DRIFT = (_WITH_CLEAN + ", tr AS (SELECT * FROM clean WHERE dataset = 'train'), "
                 "te AS (SELECT * FROM clean WHERE dataset = 'test')"
                 + _psi(_bins("tr"), _bins("te")).replace("t.k AS n_values", "t.k AS n_bins"))
UNSEEN_TEST_CATEGORIES = (_WITH_CLEAN + ", tr AS (SELECT * FROM clean WHERE dataset = 'train'), "
                          "te AS (SELECT * FROM clean WHERE dataset = 'test')\n"
                          f"SELECT attribute, value, n AS n_test FROM ({_counts('te')}) x "
                          f"WHERE NOT EXISTS (SELECT 1 FROM ({_counts('tr')}) y "
                          "WHERE y.attribute = x.attribute AND y.value = x.value)")
DOMAIN_VALIDATION = f"""
WITH long AS (UNPIVOT (SELECT person_id, {', '.join(STRING_FIELDS)} FROM respondents)
              ON {', '.join(STRING_FIELDS)} INTO NAME attribute VALUE raw),
     vals AS (SELECT person_id, attribute,
                     CASE WHEN attribute = 'income' THEN {_label('raw')} ELSE {_trim('raw')} END AS value FROM long)
SELECT person_id, attribute, value FROM vals
WHERE value IS NOT NULL AND value <> '?'
  AND NOT EXISTS (SELECT 1 FROM category_domains d WHERE d.attribute = vals.attribute AND d.value = vals.value)"""
EXTRACTION_CONDITIONS_CHECK = """
SELECT person_id, failed FROM (
  SELECT person_id, list_filter([CASE WHEN NOT coalesce(age > 16, false) THEN 'age' END,
                                 CASE WHEN NOT coalesce(fnlwgt > 1, false) THEN 'fnlwgt' END,
                                 CASE WHEN NOT coalesce(hours_per_week > 0, false) THEN 'hours_per_week' END],
                                lambda x: x IS NOT NULL) AS failed
  FROM respondents) WHERE len(failed) > 0"""
LATE_ROWS_REPORT = """
SELECT dataset, strftime(interviewed_at, '%Y-%m') AS interview_month, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at - interviewed_at > INTERVAL 14 DAY) AS n_late,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(interviewed_at)) / 3600000000) AS BIGINT) AS max_delay_hours
FROM respondents GROUP BY ALL"""
HOUSEHOLD_SUMMARY = f"""
SELECT household_id, min(state_code) AS state_code, count(*) AS n_members, count(income) AS n_labelled,
       count(*) FILTER (WHERE {_label('income')} = '>50K') AS n_over_50k, sum(fnlwgt)::BIGINT AS total_weight,
       max(age) AS max_age
FROM respondents WHERE household_id IS NOT NULL GROUP BY household_id"""
CATEGORY_DICTIONARY = _WITH_TRAIN + f"""
, f AS (SELECT attribute, value, count(*) AS n FROM {_long('train', NOMINAL, 'person_id')} GROUP BY ALL)
SELECT attribute, value, n,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY n DESC, value) - 1 AS INTEGER) AS code FROM f
UNION ALL SELECT attribute, NULL, 0, CAST(count(*) AS INTEGER) FROM f GROUP BY attribute"""
_MD5_BUCKET = "CAST(('0x' || substr(md5('{prefix}' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT % {mod} AS INTEGER)"
HOLDOUT_SPLIT = _WITH_TRAIN + (
    "SELECT person_id, CASE WHEN " + _MD5_BUCKET.format(prefix="42:", key="person_id", mod=100)
    + " < 66 THEN 'fit' ELSE 'validation' END AS part FROM train")
_CODES = _WITH_TRAIN + f"""
, f AS (SELECT attribute, value, count(*) AS n FROM {_long('train', NOMINAL, 'person_id')} GROUP BY ALL),
  codes AS (SELECT attribute, value,
                   row_number() OVER (PARTITION BY attribute ORDER BY n DESC, value) - 1 AS code FROM f),
  unseen AS (SELECT attribute, count(*) AS code FROM f GROUP BY attribute)
"""
ENCODE_CATEGORIES = _CODES + "SELECT c.person_id, c.dataset, " + ", ".join(
    f"CAST(coalesce((SELECT code FROM codes k WHERE k.attribute = '{a}' AND k.value = c.{a}), "
    f"(SELECT code FROM unseen u WHERE u.attribute = '{a}')) AS DOUBLE) AS {a}" for a in NOMINAL) + " FROM clean c"
ENCODE_LABEL = _WITH_TRAIN + """
, f AS (SELECT income, count(*) AS n FROM train GROUP BY income),
  codes AS (SELECT income, CAST(row_number() OVER (ORDER BY n DESC, income) - 1 AS DOUBLE) AS label FROM f)
SELECT c.person_id, c.dataset, c.income, k.label FROM clean c JOIN codes k USING (income)"""
MAJORITY_CLASS_ERROR = _WITH_TRAIN + """
, m AS (SELECT income AS majority_class FROM train GROUP BY income
        ORDER BY count(*) DESC, (income <> '<=50K'), income LIMIT 1)
SELECT dataset, coalesce((SELECT majority_class FROM m), '<=50K') AS majority_class, count(*) AS n,
       avg(CASE WHEN income <> coalesce((SELECT majority_class FROM m), '<=50K') THEN 1.0 ELSE 0.0 END) AS error
FROM clean GROUP BY dataset"""

_CANDIDATES = """
, cnt AS (SELECT feature, x, count(*) AS n, count(*) FILTER (WHERE income = '>50K') AS pos FROM (
            SELECT 'education_num' AS feature, CAST(education_num AS DOUBLE) AS x, income FROM train
            UNION ALL SELECT 'hours_per_week', CAST(hours_per_week AS DOUBLE), income FROM train) GROUP BY ALL),
  run AS (SELECT feature, x, lead(x) OVER (PARTITION BY feature ORDER BY x) AS nx,
                 sum(n) OVER (PARTITION BY feature ORDER BY x) AS nl,
                 sum(pos) OVER (PARTITION BY feature ORDER BY x) AS pl,
                 sum(n) OVER (PARTITION BY feature) AS nt, sum(pos) OVER (PARTITION BY feature) AS pt FROM cnt),
  h AS (SELECT *, nt - nl AS nr, pt - pl AS pr FROM run WHERE nx IS NOT NULL),
  g AS (SELECT feature, (x + nx) / 2 AS threshold, nl, nr, pl, pr,
          (CASE WHEN pt IN (0, nt) THEN 0 ELSE -(pt / nt) * log2(pt / nt) - ((nt - pt) / nt) * log2((nt - pt) / nt) END)
          - (nl / nt) * (CASE WHEN pl IN (0, nl) THEN 0 ELSE -(pl / nl) * log2(pl / nl) - ((nl - pl) / nl) * log2((nl - pl) / nl) END)
          - (nr / nt) * (CASE WHEN pr IN (0, nr) THEN 0 ELSE -(pr / nr) * log2(pr / nr) - ((nr - pr) / nr) * log2((nr - pr) / nr) END)
          AS gain FROM h)
"""
BEST_ROOT_SPLIT = _WITH_TRAIN + _CANDIDATES + """
SELECT feature, threshold, gain, nl::BIGINT AS n_left, nr::BIGINT AS n_right,
       CASE WHEN 2 * pl > nl THEN '>50K' ELSE '<=50K' END AS left_prediction,
       CASE WHEN 2 * pr > nr THEN '>50K' ELSE '<=50K' END AS right_prediction
FROM g ORDER BY round(gain, 12) DESC, feature = 'hours_per_week', threshold LIMIT 1"""
_PREDICTED = _WITH_TRAIN + _CANDIDATES + """
, best AS (SELECT feature, threshold, CASE WHEN 2 * pl > nl THEN '>50K' ELSE '<=50K' END AS lp,
                  CASE WHEN 2 * pr > nr THEN '>50K' ELSE '<=50K' END AS rp
           FROM g ORDER BY round(gain, 12) DESC, feature = 'hours_per_week', threshold LIMIT 1),
  scored AS (SELECT c.*, CASE WHEN (CASE WHEN b.feature = 'education_num' THEN c.education_num
                                         ELSE c.hours_per_week END) <= b.threshold THEN b.lp ELSE b.rp END AS prediction
             FROM clean c, best b)
"""
ACCURACY = _PREDICTED + """
SELECT dataset, count(*) AS n, count(*) FILTER (WHERE prediction = income) AS n_correct,
       count(*) FILTER (WHERE prediction = income) / count(*) AS accuracy FROM scored GROUP BY dataset"""
ERROR_RATE = _PREDICTED + """
SELECT dataset, count(*) AS n, count(*) FILTER (WHERE prediction <> income) AS n_wrong,
       count(*) FILTER (WHERE prediction <> income) / count(*) AS error FROM scored GROUP BY dataset"""
CONFUSION_MATRIX = _PREDICTED + """
SELECT d.dataset, a.c AS actual, p.c AS predicted,
       (SELECT count(*) FROM scored s WHERE s.dataset = d.dataset AND s.income = a.c AND s.prediction = p.c) AS n
FROM (SELECT DISTINCT dataset FROM scored) d, (VALUES ('>50K'), ('<=50K')) a(c), (VALUES ('>50K'), ('<=50K')) p(c)"""
PER_CLASS_METRICS = _PREDICTED + """
, m AS (SELECT d.dataset, k.c AS income,
               (SELECT count(*) FROM scored s WHERE s.dataset = d.dataset AND s.income = k.c) AS support,
               (SELECT count(*) FROM scored s WHERE s.dataset = d.dataset AND s.prediction = k.c) AS predicted,
               (SELECT count(*) FROM scored s WHERE s.dataset = d.dataset AND s.income = k.c AND s.prediction = k.c) AS tp
        FROM (SELECT DISTINCT dataset FROM scored) d, (VALUES ('>50K'), ('<=50K')) k(c)),
  q AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
               CASE WHEN support > 0 THEN tp / support END AS recall FROM m)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM q"""
WEIGHTED_ERROR_RATE = _PREDICTED + """
SELECT dataset, count(*) AS n, avg(CASE WHEN prediction <> income THEN 1.0 ELSE 0.0 END) AS error,
       sum(fnlwgt)::BIGINT AS weight_total,
       sum(CASE WHEN prediction <> income THEN fnlwgt ELSE 0 END) / sum(fnlwgt) AS weighted_error
FROM scored GROUP BY dataset"""
ONE_RULE_BASELINE = _WITH_CLEAN + f"""
, cells AS (SELECT dataset, attribute, value, count(*) FILTER (WHERE income = '>50K') AS pos,
                   count(*) FILTER (WHERE income <> '>50K') AS neg
            FROM {_long('clean', NOMINAL, 'dataset, income')} GROUP BY ALL),
  rule AS (SELECT attribute, value, CASE WHEN pos > neg THEN '>50K' ELSE '<=50K' END AS r
           FROM cells WHERE dataset = 'train'),
  dflt AS (SELECT CASE WHEN count(*) FILTER (WHERE income = '>50K') > count(*) FILTER (WHERE income <> '>50K')
                  THEN '>50K' ELSE '<=50K' END AS d FROM clean WHERE dataset = 'train'),
  err AS (SELECT c.attribute,
            sum(CASE WHEN dataset = 'train' THEN CASE WHEN coalesce(r.r, d) = '>50K' THEN neg ELSE pos END END)
              / sum(CASE WHEN dataset = 'train' THEN pos + neg END) AS training_error,
            sum(CASE WHEN dataset = 'test' THEN CASE WHEN coalesce(r.r, d) = '>50K' THEN neg ELSE pos END END)
              / sum(CASE WHEN dataset = 'test' THEN pos + neg END) AS test_error
          FROM cells c LEFT JOIN rule r USING (attribute, value), dflt GROUP BY c.attribute)
SELECT attribute, training_error, test_error,
       row_number() OVER (ORDER BY training_error, list_position({list(NOMINAL)}, attribute)) = 1 AS chosen FROM err"""
_NB_TERMS = " + ".join(
    f"ln((coalesce((SELECT {{side}} FROM cnt k WHERE k.attribute = '{a}' AND k.value = t.{a}), 0) + 1) "
    f"/ ({{prior}} + (SELECT k FROM kv WHERE kv.attribute = '{a}') + 1))" for a in NOMINAL)
NAIVE_BAYES_BASELINE = _WITH_TRAIN + f"""
, cnt AS (SELECT attribute, value, count(*) FILTER (WHERE income = '>50K') AS p,
                 count(*) FILTER (WHERE income <> '>50K') AS q FROM {_long('train', NOMINAL, 'income')} GROUP BY ALL),
  kv AS (SELECT attribute, count(*) AS k FROM cnt GROUP BY attribute),
  pr AS (SELECT count(*) FILTER (WHERE income = '>50K') AS cp, count(*) FILTER (WHERE income <> '>50K') AS cn
         FROM train),
  s AS (SELECT t.person_id, t.income,
               ln(pr.cp / (pr.cp + pr.cn)) + {_NB_TERMS.format(side='p', prior='pr.cp')}
               - ln(pr.cn / (pr.cp + pr.cn)) - ({_NB_TERMS.format(side='q', prior='pr.cn')}) AS margin
        FROM clean t, pr WHERE t.dataset = 'test')
SELECT person_id, CASE WHEN margin > 0 THEN '>50K' ELSE '<=50K' END AS prediction, margin,
       (CASE WHEN margin > 0 THEN '>50K' ELSE '<=50K' END) = income AS correct FROM s"""

# -------------------------------------------------- change feed, requests

_MERGE = """
, w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, update_id DESC) AS r
                       FROM upd) WHERE r = 1)
SELECT coalesce(b.person_id, w.person_id) AS person_id, b.household_id, b.state_code, b.dataset, """ + ", ".join(
    f"CASE WHEN w.person_id IS NOT NULL THEN w.{c} ELSE b.{c} END AS {c}" for c in FIELD_NAMES) + """,
       b.interviewed_at, w.update_id AS last_update_id
FROM base b FULL OUTER JOIN w ON b.person_id = w.person_id
WHERE w.person_id IS NULL OR w.op <> 'delete'"""
APPLY_RECORD_UPDATES = "WITH base AS (SELECT * FROM respondents), upd AS (SELECT * FROM record_updates)" + _MERGE
RESPONDENTS_AS_OF = ("WITH base AS (SELECT * FROM respondents WHERE loaded_at <= TIMESTAMP '2026-07-01 00:00:00'), "
                     "upd AS (SELECT * FROM record_updates WHERE changed_at <= TIMESTAMP '2026-07-01 00:00:00')"
                     + _MERGE)
RESOLVE_REQUEST_OUTCOMES = """
SELECT o.request_id, arg_min(income, (-epoch_us(observed_at), income)) AS income, count(*) AS n_outcomes,
       count(DISTINCT income) > 1 AS corrected, max(observed_at) AS last_observed_at,
       bool_or(k.request_id IS NOT NULL) AS known_request
FROM request_outcomes o LEFT JOIN (SELECT DISTINCT request_id FROM score_requests) k USING (request_id)
GROUP BY o.request_id"""
_UNIQUE_REQUESTS = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS r
                          FROM score_requests) WHERE r = 1)
"""
DEDUPE_SCORE_REQUESTS = """
SELECT request_id, arg_min(sent_at, received_at) AS sent_at, arg_min(channel, received_at) AS channel,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS n_copies
FROM score_requests GROUP BY request_id"""
STREAM_REQUEST_COUNTS_BY_HOUR = _UNIQUE_REQUESTS + """
SELECT date_trunc('hour', sent_at) AS window_start, channel,
       count(*) FILTER (WHERE NOT received_at > sent_at + INTERVAL 1 HOUR) AS n_on_time,
       count(*) FILTER (WHERE received_at > sent_at + INTERVAL 1 HOUR) AS n_late
FROM u GROUP BY ALL"""
STREAM_REQUEST_PROFILE = _UNIQUE_REQUESTS + f"""
SELECT channel, count(*) AS n_requests, avg(age) AS mean_age, avg(hours_per_week) AS mean_hours,
       count(*) FILTER (WHERE {' OR '.join(f"{c} IS NULL OR {_trim(c)} = '?'" for c in ['work_class', 'occupation', 'native_country'])}) AS n_unknown,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM u GROUP BY channel"""
REQUEST_DRIFT = (_WITH_TRAIN + ", " + _UNIQUE_REQUESTS.strip()[5:] + ", rq AS (SELECT * FROM ("
                 f"SELECT attribute, {_trim('value')} AS value FROM {_long('u', NOMINAL, 'request_id')}) "
                 "WHERE value IS NOT NULL AND value <> '?')"
                 + _psi(_counts("train"), "SELECT attribute, value, count(*) AS n FROM rq GROUP BY ALL"))

# ------------------------------------------------- text files and reports

SCAN_TEXT = r"SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value FROM census_lines"
EXPORT_CENSUS_TEXT = _WITH_CLEAN + "SELECT person_id, dataset, concat_ws(', ', " + ", ".join(
    ("CASE WHEN dataset = 'test' THEN income || '.' ELSE income END" if c == "income"
     else f"CAST({c} AS VARCHAR)" if c in NUMERIC else c) for c in FIELD_NAMES) + ") AS line FROM clean"
_SLOTS = ", ".join(f"({i}, '{a}')" for i, a in enumerate(NUMERIC + NOMINAL))
FEATURE_SLOT_MAP = _WITH_TRAIN + f"""
, k AS (SELECT attribute, count(DISTINCT value) + 1 AS n FROM {_long('train', NOMINAL, 'person_id')} GROUP BY attribute),
  slots AS (SELECT * FROM (VALUES {_SLOTS}) s(slot, attribute))
SELECT CAST(slot AS INTEGER) AS slot, s.attribute,
       CASE WHEN slot < 6 THEN 'continuous' ELSE 'nominal' END AS kind, CAST(k.n AS INTEGER) AS n_categories,
       CAST(greatest(41, (SELECT max(n) FROM k)) AS INTEGER) AS max_bins
FROM slots s LEFT JOIN k USING (attribute)"""
ASSEMBLE_FEATURES = _CODES + "SELECT c.person_id, c.dataset, [" + ", ".join(
    [f"CAST(c.{n} AS DOUBLE)" for n in NUMERIC]
    + [f"CAST(coalesce((SELECT code FROM codes k WHERE k.attribute = '{a}' AND k.value = c.{a}), "
       f"(SELECT code FROM unseen u WHERE u.attribute = '{a}')) AS DOUBLE)" for a in NOMINAL]) + "] AS features FROM clean c"
_REPORT_STATS = " UNION ALL ".join(
    f"SELECT dataset, '{c}' AS attribute, CAST(count({c}) AS DOUBLE) AS \"count\", avg({c}) AS \"mean\", "
    f"stddev_pop({c}) AS \"stddev\", CAST(max({c}) AS DOUBLE) AS \"max\", CAST(min({c}) AS DOUBLE) AS \"min\" "
    f"FROM rec GROUP BY dataset" for c in NUMERIC)
PROFILE_CENSUS_REPORT = _WITH_LINES + f""", rec AS ({_INGESTED}),
  stats AS ({_REPORT_STATS}),
  long AS {_long('rec', STRING_FIELDS)},
  freq AS (SELECT dataset, attribute, value, count(*) AS n FROM long GROUP BY ALL)
""" + "\nUNION ALL ".join(
    f"SELECT dataset, attribute, '{m}' AS metric, CAST(NULL AS VARCHAR) AS value, \"{m}\" AS number FROM stats"
    for m in ["count", "mean", "stddev", "max", "min"]) + """
UNION ALL SELECT dataset, attribute, 'frequency', value, CAST(n AS DOUBLE) FROM freq
UNION ALL SELECT dataset, attribute, 'distinct', NULL, CAST(count(*) AS DOUBLE) FROM freq GROUP BY dataset, attribute
UNION ALL SELECT dataset, attribute, 'share', value, n * 100.0 / sum(n) OVER (PARTITION BY dataset)
          FROM freq WHERE attribute = 'income'"""


def _h(p: str, n: str) -> str:
    p, n = f"({p})", f"({n})"
    return f"(CASE WHEN {p} = 0 OR {p} = {n} THEN 0 ELSE -({p} / {n}) * log2({p} / {n}) - (({n} - {p}) / {n}) * log2(({n} - {p}) / {n}) END)"


_NUM_VALUES = ", ".join(f"('{a}')" for a in NUMERIC)
INFORMATION_GAIN_PER_ATTRIBUTE = _WITH_TRAIN + f"""
, num AS (SELECT attribute, CAST(value AS DOUBLE) AS x, count(*) AS n, count(*) FILTER (WHERE income = '>50K') AS pos
          FROM (UNPIVOT (SELECT income, {', '.join(NUMERIC)} FROM train) ON {', '.join(NUMERIC)}
                INTO NAME attribute VALUE value) GROUP BY ALL),
  run AS (SELECT attribute, x, lead(x) OVER (PARTITION BY attribute ORDER BY x) AS nx,
                 sum(n) OVER (PARTITION BY attribute ORDER BY x) AS nl,
                 sum(pos) OVER (PARTITION BY attribute ORDER BY x) AS pl,
                 sum(n) OVER (PARTITION BY attribute) AS nt, sum(pos) OVER (PARTITION BY attribute) AS pt FROM num),
  g AS (SELECT attribute, (x + nx) / 2 AS threshold,
               {_h('pt', 'nt')} - nl / nt * {_h('pl', 'nl')} - (nt - nl) / nt * {_h('pt - pl', 'nt - nl')} AS gain
        FROM run WHERE nx IS NOT NULL),
  best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY round(gain, 12) DESC, threshold) AS r
                          FROM g) WHERE r = 1),
  nomc AS (SELECT attribute, value, count(*) AS n, count(*) FILTER (WHERE income = '>50K') AS pos
           FROM {_long('train', NOMINAL, 'income')} GROUP BY ALL),
  nomt AS (SELECT *, sum(n) OVER (PARTITION BY attribute) AS tn, sum(pos) OVER (PARTITION BY attribute) AS tp FROM nomc)
SELECT attribute, 'nominal' AS kind, max({_h('tp', 'tn')}) - sum(n / tn * {_h('pos', 'n')}) AS gain,
       CAST(NULL AS DOUBLE) AS threshold FROM nomt GROUP BY attribute
UNION ALL
SELECT a.attribute, 'continuous', coalesce(b.gain, 0.0), b.threshold
FROM (VALUES {_NUM_VALUES}) a(attribute) LEFT JOIN best b USING (attribute)"""


# Job name to its reference query.
BY_JOB: dict[str, str] = {
    "drop_banner_lines": DROP_BANNER_LINES, "drop_empty_lines": DROP_EMPTY_LINES,
    "drop_unknown_rows": DROP_UNKNOWN_ROWS, "split_fields": SPLIT_FIELDS, "parse_records": PARSE_RECORDS,
    "cleaning_counts": CLEANING_COUNTS, "quarantine_bad_lines": QUARANTINE_BAD_LINES,
    "first_line_per_file": FIRST_LINE_PER_FILE, "ingest_census_text": INGEST_CENSUS_TEXT,
    "stream_ingest_census_lines": INGEST_CENSUS_TEXT,
    "load_census_table": LOAD_CENSUS_TABLE, "stream_clean_respondents": LOAD_CENSUS_TABLE,
    "normalize_labels": NORMALIZE_LABELS, "trim_categories": TRIM_CATEGORIES, "preview_rows": PREVIEW_ROWS,
    "numeric_stats": NUMERIC_STATS, "value_frequencies": VALUE_FREQUENCIES, "distinct_counts": DISTINCT_COUNTS,
    "rank_by_frequency": RANK_BY_FREQUENCY, "class_distribution": CLASS_DISTRIBUTION,
    "class_share_with_unknowns": CLASS_SHARE_WITH_UNKNOWNS, "missing_value_report": MISSING_VALUE_REPORT,
    "duplicate_conflicting_instances": DUPLICATE_CONFLICTING_INSTANCES, "numeric_histogram": NUMERIC_HISTOGRAM,
    "numeric_correlations": NUMERIC_CORRELATIONS, "profile_by_state": PROFILE_BY_STATE,
    "weighted_class_share": WEIGHTED_CLASS_SHARE, "weighted_totals_by_state": WEIGHTED_TOTALS_BY_STATE,
    "class_share_cube": CLASS_SHARE_CUBE, "chi_square_by_attribute": CHI_SQUARE_BY_ATTRIBUTE,
    "train_test_drift": TRAIN_TEST_DRIFT, "unseen_test_categories": UNSEEN_TEST_CATEGORIES,
    "numeric_drift": NUMERIC_DRIFT, "scan_text": SCAN_TEXT, "export_census_text": EXPORT_CENSUS_TEXT,
    "feature_slot_map": FEATURE_SLOT_MAP, "assemble_features": ASSEMBLE_FEATURES,
    "profile_census_report": PROFILE_CENSUS_REPORT,
    "information_gain_per_attribute": INFORMATION_GAIN_PER_ATTRIBUTE,
    "domain_validation": DOMAIN_VALIDATION, "extraction_conditions_check": EXTRACTION_CONDITIONS_CHECK,
    "late_rows_report": LATE_ROWS_REPORT, "household_summary": HOUSEHOLD_SUMMARY,
    "category_dictionary": CATEGORY_DICTIONARY, "holdout_split": HOLDOUT_SPLIT,
    "encode_categories": ENCODE_CATEGORIES, "encode_label": ENCODE_LABEL,
    "majority_class_error": MAJORITY_CLASS_ERROR, "best_root_split": BEST_ROOT_SPLIT, "accuracy": ACCURACY,
    "error_rate": ERROR_RATE, "confusion_matrix": CONFUSION_MATRIX, "per_class_metrics": PER_CLASS_METRICS,
    "weighted_error_rate": WEIGHTED_ERROR_RATE, "one_rule_baseline": ONE_RULE_BASELINE,
    "naive_bayes_baseline": NAIVE_BAYES_BASELINE, "apply_record_updates": APPLY_RECORD_UPDATES,
    "stream_apply_record_updates": APPLY_RECORD_UPDATES, "respondents_as_of": RESPONDENTS_AS_OF,
    "resolve_request_outcomes": RESOLVE_REQUEST_OUTCOMES, "dedupe_score_requests": DEDUPE_SCORE_REQUESTS,
    "stream_request_counts_by_hour": STREAM_REQUEST_COUNTS_BY_HOUR,
    "stream_request_profile": STREAM_REQUEST_PROFILE, "request_drift": REQUEST_DRIFT,
}
