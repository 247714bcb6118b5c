"""The reports restated as plain SQL over the tables, one constant per report.

Each constant is a single SELECT over views named like the tables
(``event_records``, ``event_lines``, ``domain_lines``, ``country_codes``,
``event_codes``, ``store_documents``). They are written for DuckDB and serve
as independent statements of what the DataFrame plans compute; the tests run
both and compare.
"""

from __future__ import annotations

from presswire.schema import EVENT_COLUMNS, EVENT_LAYOUT

_HOST_RE = r"^\s*(?i:https?|ftp)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:@]*)(?::\d*)?(?:[/?#]|\s*$)"


def _host(url: str) -> str:
    extracted = f"regexp_extract({url}, '{_HOST_RE}', 1)"
    return f"nullif(regexp_replace({extracted}, '^\\s+|\\s+$', '', 'g'), '')"


def _domain(url: str) -> str:
    return f"replace({_host(url)}, 'www.', '')"


_CONVERT = {
    "bigint": "CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END",
    "int": "CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END",
    "double": (
        "CASE WHEN regexp_full_match({f}, '\\s*[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*')"
        " THEN TRY_CAST(trim({f}) AS DOUBLE) END"
    ),
    "date": "CASE WHEN regexp_full_match({f}, '[0-9]{{8}}') THEN CAST(TRY_STRPTIME({f}, '%Y%m%d') AS DATE) END",
    "boolean": "CASE WHEN {f} = '' THEN NULL ELSE {f} = '1' END",
    "string": "nullif({f}, '')",
}


def _typed_fields() -> str:
    return ",\n  ".join(
        _CONVERT[kind].format(f=f"t[{i + 1}]") + f" AS {name}" for i, (name, kind) in enumerate(EVENT_LAYOUT)
    )


_TOKENS = """SELECT file_name, arrived_at, line_no, regexp_replace(line, '\\r$', '') AS line,
         string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS t
  FROM event_lines"""

_PARSED = f"""SELECT file_name, arrived_at, line_no,
  {_typed_fields()}
FROM ({_TOKENS}) WHERE len(t) = 58"""

_DOMAINS = """SELECT domain, arg_max(alpha2, line_no) AS alpha2 FROM (
  SELECT line_no, f[1] AS domain, f[2] AS alpha2 FROM (
    SELECT line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM domain_lines)
  WHERE len(f) >= 2 AND f[2] <> '') GROUP BY domain"""

_RECODED = f"""SELECT d.domain, d.alpha2, c.alpha3 FROM ({_DOMAINS}) d
  LEFT JOIN country_codes c ON c.alpha2 = d.alpha2"""

_MEDIA = f"""SELECT e.*, r.alpha3 AS media_country FROM event_records e
  LEFT JOIN ({_RECODED}) r ON r.domain = {_domain('e.source_url')}"""

_OBS = f"""SELECT event_code, media_country, avg_tone, day AS date FROM ({_MEDIA})
  WHERE day IS NOT NULL AND event_code IS NOT NULL AND avg_tone IS NOT NULL AND media_country IS NOT NULL"""

_OCC = """SELECT event_code, date_added AS date FROM event_records
  WHERE event_code IS NOT NULL AND date_added IS NOT NULL"""

_COLS = ", ".join(EVENT_COLUMNS)

SCAN_EVENT_FILES = "SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM event_lines"

PARSE_EVENTS = f"SELECT file_name, line_no, {_COLS} FROM ({_PARSED})"

INGEST_EVENT_FILES = PARSE_EVENTS

VALIDATE_RECORDS = f"""SELECT file_name, line_no, CAST(len(t) AS INTEGER) AS width, line
FROM ({_TOKENS}) WHERE len(t) <> 58"""

RESUME_INGEST_AFTER_STOP = f"""SELECT file_name, line_no, {_COLS} FROM ({_PARSED})
WHERE file_name NOT IN (SELECT file_name FROM ingest_commits)"""

INGEST_FILE_REPORT = f"""SELECT l.file_name, l.arrived_at, l.lines,
  coalesce(p.accepted, 0) AS accepted, l.lines - coalesce(p.accepted, 0) AS rejected,
  p.min_added, p.max_added, coalesce(p.late_lines, 0) AS late_lines, coalesce(p.null_fields, 0) AS null_fields
FROM (SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS lines FROM event_lines GROUP BY file_name) l
LEFT JOIN (
  SELECT file_name, count(*) AS accepted, min(date_added) AS min_added, max(date_added) AS max_added,
         count(*) FILTER (WHERE date_added < CAST(timezone('UTC', arrived_at) AS DATE) - 1) AS late_lines,
         sum({' + '.join(f'CAST({c} IS NULL AS BIGINT)' for c in EVENT_COLUMNS)}) AS null_fields
  FROM ({_PARSED}) GROUP BY file_name) p ON p.file_name = l.file_name"""

LOAD_DOMAIN_COUNTRIES = _DOMAINS

RECODE_COUNTRIES = _RECODED

EXTRACT_SOURCE_HOSTS = f"SELECT global_event_id, source_url, {_host('source_url')} AS host FROM event_records"

NORMALIZE_DOMAINS = f"""SELECT global_event_id, {_host('source_url')} AS host, {_domain('source_url')} AS domain
FROM event_records"""

JOIN_DOMAIN_COUNTRY = f"""SELECT e.global_event_id, {_domain('e.source_url')} AS domain, d.alpha2
FROM event_records e LEFT JOIN ({_DOMAINS}) d ON d.domain = {_domain('e.source_url')}"""

WITH_MEDIA_COUNTRY = _MEDIA

LABEL_EVENT_CODES = """SELECT e.global_event_id, e.event_code, c.label
FROM event_records e LEFT JOIN event_codes c ON c.event_code = e.event_code"""

FILTER_BY_TOPIC_KEYWORD = f"""SELECT {_COLS} FROM event_records
WHERE event_code IN (SELECT event_code FROM event_codes WHERE contains(lower(label), lower('truce')))"""

KEYWORD_TOPIC_DAILY_COUNTS = """SELECT date_added AS date, 'truce' AS keyword, count(*) AS event_count,
  count(DISTINCT event_code) AS codes
FROM event_records
WHERE date_added IS NOT NULL
  AND event_code IN (SELECT event_code FROM event_codes WHERE contains(lower(label), lower('truce')))
GROUP BY date_added"""

TOPIC_OCCURRENCES = _OCC

DAILY_EVENT_COUNTS = f"SELECT date, event_code, count(*) AS event_count FROM ({_OCC}) GROUP BY date, event_code"

DAILY_TOP_TOPICS = f"""SELECT r.date, CAST(r.rank AS INTEGER) AS rank, r.event_code, c.label, r.event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY event_count DESC, event_code) AS rank
  FROM ({DAILY_EVENT_COUNTS})) r
LEFT JOIN event_codes c ON c.event_code = r.event_code WHERE r.rank <= 5"""

TRENDING_DOCUMENTS = f"""SELECT date, CAST(json_object('date', strftime(date, '%Y-%m-%d'), 'topics',
    list(json_object('value', event_code || ' - ' || coalesce(label, 'null'), 'score', event_count) ORDER BY rank))
  AS VARCHAR) AS document
FROM ({DAILY_TOP_TOPICS}) GROUP BY date"""

DAILY_ROOT_COUNTS = f"""SELECT r.date, r.root_code, c.label, r.event_count,
  r.event_count / sum(r.event_count) OVER (PARTITION BY r.date) AS share
FROM (SELECT date, substr(event_code, 1, 2) AS root_code, count(*) AS event_count FROM ({_OCC}) GROUP BY ALL) r
LEFT JOIN event_codes c ON c.event_code = r.root_code"""

DAILY_MENTION_WEIGHTED_TOPICS = """SELECT date, CAST(rank AS INTEGER) AS rank, event_code, mentions, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY mentions DESC, event_code) AS rank FROM (
    SELECT date_added AS date, event_code, coalesce(sum(num_mentions), 0) AS mentions, count(*) AS event_count
    FROM event_records WHERE event_code IS NOT NULL AND date_added IS NOT NULL GROUP BY ALL))
WHERE rank <= 5"""

WEEKLY_TRENDING_TOPICS = f"""SELECT week_start, CAST(rank AS INTEGER) AS rank, event_code, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY event_count DESC, event_code) AS rank FROM (
    SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, event_code, count(*) AS event_count
    FROM ({_OCC}) GROUP BY ALL))
WHERE rank <= 10"""

TRENDING_TOPICS_BY_EVENT_DAY = """SELECT date, CAST(rank AS INTEGER) AS rank, event_code, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY event_count DESC, event_code) AS rank FROM (
    SELECT day AS date, event_code, count(*) AS event_count
    FROM event_records WHERE event_code IS NOT NULL AND day IS NOT NULL GROUP BY ALL))
WHERE rank <= 5"""

NEW_TOPICS_PER_DAY = f"""SELECT event_code, min(date) AS first_date,
  arg_min(event_count, date) AS first_day_count
FROM ({DAILY_EVENT_COUNTS}) GROUP BY event_code"""

TOPIC_BURST_DETECTION = f"""WITH counts AS ({DAILY_EVENT_COUNTS}),
span AS (SELECT min(date) AS d0, max(date) AS d1 FROM counts),
grid AS (
  SELECT CAST(g.date AS DATE) AS date, c.event_code, coalesce(n.event_count, 0) AS event_count
  FROM span, generate_series(span.d0, span.d1, INTERVAL 1 DAY) AS g(date)
  CROSS JOIN (SELECT DISTINCT event_code FROM counts) c
  LEFT JOIN counts n ON n.date = CAST(g.date AS DATE) AND n.event_code = c.event_code),
stats AS (
  SELECT date, event_code, event_count,
    avg(event_count) OVER w AS baseline_mean, stddev_pop(event_count) OVER w AS baseline_std
  FROM grid WINDOW w AS (PARTITION BY event_code ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT date, event_code, event_count, baseline_mean, baseline_std,
  CASE WHEN baseline_std > 0 THEN (event_count - baseline_mean) / baseline_std END AS z
FROM stats, span
WHERE date >= d0 + 28
  AND ((event_count >= 20 AND baseline_std > 0 AND (event_count - baseline_mean) / baseline_std >= 4)
       OR (baseline_std = 0 AND event_count > baseline_mean + 20))"""

TONE_OBSERVATIONS = _OBS

DAILY_COUNTRY_TONE = f"""SELECT date, event_code, media_country, avg(avg_tone) AS avg_tone, count(*) AS event_count
FROM ({_OBS}) GROUP BY ALL"""

COLLECT_COUNTRY_TONES = f"""SELECT date, event_code,
  list({{'countryCode': media_country, 'value': avg_tone}} ORDER BY media_country) AS countries
FROM ({DAILY_COUNTRY_TONE}) GROUP BY date, event_code"""

COUNTRY_TONE_TRAILING_7D = f"""WITH daily AS (
  SELECT date, media_country, sum(avg_tone) AS s, count(*) AS n FROM ({_OBS}) GROUP BY ALL)
SELECT d.date, d.media_country, sum(p.s) / sum(p.n) AS avg_tone_7d, sum(p.n) AS event_count_7d
FROM daily d JOIN daily p ON p.media_country = d.media_country AND p.date BETWEEN d.date - 6 AND d.date
GROUP BY d.date, d.media_country"""

MONTHLY_COUNTRY_TONE = f"""SELECT CAST(date_trunc('month', date) AS DATE) AS month, media_country,
  avg(avg_tone) AS avg_tone, count(*) AS event_count FROM ({_OBS}) GROUP BY ALL"""

TONE_BY_ROOT_AND_COUNTRY = f"""SELECT date, substr(event_code, 1, 2) AS root_code, media_country,
  avg(avg_tone) AS avg_tone, count(*) AS event_count FROM ({_OBS}) GROUP BY ALL"""

MEDIA_COUNTRY_SHARE = f"""SELECT date, media_country, event_count,
  event_count / sum(event_count) OVER (PARTITION BY date) AS share FROM (
  SELECT date_added AS date, media_country, count(*) AS event_count FROM ({_MEDIA})
  WHERE date_added IS NOT NULL AND media_country IS NOT NULL GROUP BY ALL)"""

CROSS_BORDER_COVERAGE = f"""SELECT CAST(date_trunc('month', date_added) AS DATE) AS month, media_country,
  event_geo_country_code, count(*) AS event_count FROM ({_MEDIA})
WHERE date_added IS NOT NULL AND event_geo_country_code IS NOT NULL AND media_country IS NOT NULL GROUP BY ALL"""

DAILY_TOP_TOPICS_BY_MEDIA_COUNTRY = f"""SELECT date, media_country, CAST(rank AS INTEGER) AS rank, event_code, event_count
FROM (SELECT *, row_number() OVER (PARTITION BY date, media_country ORDER BY event_count DESC, event_code) AS rank
  FROM (SELECT date_added AS date, media_country, event_code, count(*) AS event_count FROM ({_MEDIA})
    WHERE event_code IS NOT NULL AND date_added IS NOT NULL AND media_country IS NOT NULL GROUP BY ALL))
WHERE rank <= 5"""

UNMAPPED_DOMAIN_REPORT = f"""SELECT e.domain,
  CASE WHEN d.domain IS NULL THEN 'no_entry' ELSE 'unknown_country' END AS reason,
  d.alpha2, count(*) AS event_count
FROM (SELECT {_domain('source_url')} AS domain FROM event_records) e
LEFT JOIN ({_DOMAINS}) d ON d.domain = e.domain
LEFT JOIN country_codes c ON c.alpha2 = d.alpha2
WHERE e.domain IS NOT NULL AND c.alpha3 IS NULL GROUP BY ALL"""

OUTLET_DAILY_VOLUME = f"""SELECT date_added AS date, {_domain('source_url')} AS domain, count(*) AS event_count,
  coalesce(sum(num_mentions), 0) AS mentions, avg(avg_tone) AS avg_tone
FROM event_records WHERE date_added IS NOT NULL AND {_domain('source_url')} IS NOT NULL GROUP BY ALL"""

SOURCE_DIVERSITY_DAILY = f"""SELECT date_added AS date, event_code, count(*) AS event_count,
  count(DISTINCT {_domain('source_url')}) AS outlets
FROM event_records WHERE date_added IS NOT NULL AND event_code IS NOT NULL GROUP BY ALL"""

ACTOR_COUNTRY_PAIR_DAILY = """SELECT day AS date, actor1_country_code, actor2_country_code, count(*) AS event_count,
  avg(goldstein) AS avg_goldstein, avg(avg_tone) AS avg_tone
FROM event_records
WHERE day IS NOT NULL AND actor1_country_code IS NOT NULL AND actor2_country_code IS NOT NULL GROUP BY ALL"""

GOLDSTEIN_COUNTRY_DAILY = """SELECT day AS date, actor1_country_code, count(*) AS event_count,
  avg(goldstein) AS avg_goldstein, min(goldstein) AS min_goldstein, max(goldstein) AS max_goldstein
FROM event_records WHERE day IS NOT NULL AND actor1_country_code IS NOT NULL GROUP BY ALL"""

QUAD_CLASS_DAILY_MIX = """SELECT date, quad_class, event_count,
  event_count / sum(event_count) OVER (PARTITION BY date) AS share FROM (
  SELECT date_added AS date, quad_class, count(*) AS event_count FROM event_records
  WHERE date_added IS NOT NULL AND quad_class IS NOT NULL GROUP BY ALL)"""

EVENT_GEO_GRID_DAILY = """SELECT date_added AS date, CAST(floor(event_geo_lat) AS INTEGER) AS lat_cell,
  CAST(floor(event_geo_long) AS INTEGER) AS lon_cell, count(*) AS event_count, avg(avg_tone) AS avg_tone
FROM event_records
WHERE date_added IS NOT NULL AND event_geo_lat IS NOT NULL AND event_geo_long IS NOT NULL GROUP BY ALL"""

LATE_ARRIVAL_PROFILE = """SELECT lag_days, event_count, event_count / sum(event_count) OVER () AS share FROM (
  SELECT CAST(date_added - day AS INTEGER) AS lag_days, count(*) AS event_count FROM event_records
  WHERE day IS NOT NULL AND date_added IS NOT NULL GROUP BY ALL)"""

TOP_ACTORS_DAILY = """SELECT date, CAST(rank AS INTEGER) AS rank, actor_name, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY event_count DESC, actor_name) AS rank FROM (
    SELECT date, actor_name, count(*) AS event_count FROM (
      SELECT date_added AS date, upper(regexp_replace(actor1_name, '^\\s+|\\s+$', '', 'g')) AS actor_name
      FROM event_records WHERE date_added IS NOT NULL AND actor1_name IS NOT NULL)
    WHERE actor_name <> '' GROUP BY date, actor_name))
WHERE rank <= 10"""

CODE_CONSISTENCY_REPORT = """SELECT issue, event_code, count(*) AS event_count FROM (
  SELECT 'unknown_code' AS issue, event_code FROM event_records
    WHERE event_code IS NOT NULL AND event_code NOT IN (SELECT event_code FROM event_codes)
  UNION ALL
  SELECT 'base_mismatch', event_code FROM event_records
    WHERE event_code IS NOT NULL AND (event_base_code IS NULL OR event_base_code <> substr(event_code, 1, 3))
  UNION ALL
  SELECT 'root_mismatch', event_code FROM event_records
    WHERE event_code IS NOT NULL AND (event_root_code IS NULL OR event_root_code <> substr(event_code, 1, 2)))
GROUP BY ALL"""

MALFORMED_URL_REPORT = f"""SELECT source_url, count(*) AS event_count FROM event_records
WHERE {_host('source_url')} IS NULL GROUP BY source_url"""

# Rows still tied on every preference key are told apart by the whole row, largest first.
_ROW_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in EVENT_COLUMNS)

DEDUPE_EVENT_ARCHIVE = f"""SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY global_event_id
    ORDER BY date_added DESC NULLS LAST, num_mentions DESC NULLS LAST, num_articles DESC NULLS LAST,
             {_ROW_ORDER}) AS rn
  FROM event_records) WHERE rn = 1"""

DUPLICATE_EVENT_REPORT = f"""SELECT global_event_id, count(*) AS copies,
  count(DISTINCT ({_COLS})) AS versions, min(date_added) AS first_added, max(date_added) AS last_added
FROM event_records GROUP BY global_event_id HAVING count(*) > 1"""

MERGE_EVENT_UPDATES = f"""SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY global_event_id
    ORDER BY date_added DESC NULLS LAST, is_line DESC, arrived_at DESC NULLS LAST, file_name DESC NULLS LAST,
             line_no DESC NULLS LAST, mentions_a DESC NULLS LAST, articles_a DESC NULLS LAST, {_ROW_ORDER}) AS rn
  FROM (
    SELECT {_COLS}, 0 AS is_line, NULL::TIMESTAMPTZ AS arrived_at, NULL AS file_name, NULL::BIGINT AS line_no,
           num_mentions AS mentions_a, num_articles AS articles_a
      FROM event_records
    UNION ALL
    SELECT {_COLS}, 1, arrived_at, file_name, line_no, NULL, NULL
      FROM ({_PARSED}) WHERE global_event_id IS NOT NULL))
WHERE rn = 1"""

_BODY_DATE = "CASE WHEN json_valid(body) AND json_type(body, '$.date') = 'VARCHAR' THEN body ->> '$.date' END"

STORE_DOCUMENT_AUDIT = f"""SELECT collection, date,
  count(*) FILTER (WHERE NOT deleted) AS live, count(*) FILTER (WHERE deleted) AS deleted,
  count(*) FILTER (WHERE doc_id IS DISTINCT FROM date) AS legacy,
  max(TRY_CAST(split_part(rev, '-', 1) AS INTEGER)) AS max_generation
FROM (SELECT *, {_BODY_DATE} AS date FROM store_documents) GROUP BY collection, date"""

DEDUPE_STORE_DOCUMENTS = f"""SELECT collection, date, doc_id, rev, body FROM (
  SELECT *, row_number() OVER (PARTITION BY collection, date
    ORDER BY updated_at DESC, (doc_id = date) DESC, doc_id) AS rn
  FROM (SELECT *, {_BODY_DATE} AS date FROM store_documents WHERE NOT deleted) WHERE date IS NOT NULL)
WHERE rn = 1"""

_LINE_OCC = f"""SELECT event_code, date_added AS date FROM ({_PARSED})
  WHERE event_code IS NOT NULL AND date_added IS NOT NULL"""

_LINE_RANKED = f"""SELECT r.*, c.label FROM (
    SELECT date, event_code, n, row_number() OVER (PARTITION BY date ORDER BY n DESC, event_code) AS rank
    FROM (SELECT date, event_code, count(*) AS n FROM ({_LINE_OCC}) GROUP BY ALL)) r
  LEFT JOIN event_codes c ON c.event_code = r.event_code WHERE r.rank <= 5"""

TRENDING_TOPICS = f"""SELECT date, list({{'value': event_code || ' - ' || coalesce(label, 'null'), 'score': n}}
  ORDER BY rank) AS topics FROM ({_LINE_RANKED})
GROUP BY date"""

WRITE_DOCUMENTS = f"""WITH docs AS (
  SELECT strftime(date, '%Y-%m-%d') AS doc_id, CAST(json_object('date', strftime(date, '%Y-%m-%d'), 'topics',
      list(json_object('value', event_code || ' - ' || coalesce(label, 'null'), 'score', n) ORDER BY rank)) AS VARCHAR) AS body
  FROM ({_LINE_RANKED}) GROUP BY date),
stored AS (
  SELECT doc_id, max(TRY_CAST(split_part(rev, '-', 1) AS INTEGER)) AS gen FROM store_documents
  WHERE collection = 'trending_topics' GROUP BY doc_id)
SELECT 'trending_topics' AS collection, d.doc_id, CAST(coalesce(s.gen, 0) + 1 AS INTEGER) AS generation, d.body
FROM docs d LEFT JOIN stored s ON s.doc_id = d.doc_id"""

PRESS_TONE_GAP = f"""WITH tones AS (SELECT * FROM ({DAILY_COUNTRY_TONE}) WHERE isfinite(avg_tone))
SELECT a.media_country, count(*) AS topic_days, avg(a.avg_tone - a.others) AS tone_gap FROM (
  SELECT a.date, a.event_code, a.media_country, a.avg_tone, avg(b.avg_tone) AS others
  FROM tones a JOIN tones b ON a.date = b.date AND a.event_code = b.event_code AND a.media_country <> b.media_country
  GROUP BY ALL) a GROUP BY a.media_country"""

COUNTRY_CONFLICT_SPELLS = """WITH rows AS (
  SELECT least(actor1_country_code, actor2_country_code) AS country_a,
    greatest(actor1_country_code, actor2_country_code) AS country_b, day, global_event_id
  FROM event_records WHERE quad_class = 4 AND day IS NOT NULL AND actor1_country_code <> actor2_country_code),
numbered AS (SELECT *, day - CAST(dense_rank() OVER (PARTITION BY country_a, country_b ORDER BY day) AS INTEGER) AS run FROM rows)
SELECT country_a, country_b, min(day) AS start_day, max(day) AS end_day, count(DISTINCT global_event_id) AS event_count
FROM numbered GROUP BY country_a, country_b, run"""

EVENT_FOLLOW_UPS = """WITH counted AS (
  SELECT DISTINCT least(actor1_country_code, actor2_country_code) AS a, greatest(actor1_country_code, actor2_country_code) AS b,
    day, event_root_code AS code
  FROM event_records WHERE day IS NOT NULL AND event_root_code IS NOT NULL AND actor1_country_code <> actor2_country_code),
contacts AS (SELECT DISTINCT a, b, day FROM counted WHERE day <= (SELECT max(day) FROM counted) - 7),
follows AS (SELECT DISTINCT c.a, c.b, c.day, n.code FROM contacts c JOIN counted n
  ON n.a = c.a AND n.b = c.b AND n.day BETWEEN c.day + 1 AND c.day + 7),
usual AS (SELECT code, count(*) / (SELECT count(*) FROM contacts) AS share FROM follows GROUP BY code),
firsts AS (SELECT code, count(*) AS days FROM counted SEMI JOIN contacts USING (a, b, day) GROUP BY code),
both_codes AS (SELECT c.code AS code, f.code AS next_code, count(*) AS n FROM counted c JOIN follows f USING (a, b, day) GROUP BY ALL)
SELECT p.code AS event_root_code, p.next_code AS next_root_code, f.days, p.n AS followed_days, p.n / f.days / u.share AS lift
FROM both_codes p JOIN firsts f ON f.code = p.code JOIN usual u ON u.code = p.next_code"""

TONE_CHANGE_DRIVERS = f"""WITH obs AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, media_country, event_code, avg_tone FROM ({_OBS}) WHERE isfinite(avg_tone)),
months AS (SELECT month, media_country, avg(avg_tone) AS tone, count(*) AS n FROM obs GROUP BY ALL),
codes AS (SELECT o.month, o.media_country, o.event_code, avg(o.avg_tone) AS t, count(*) / any_value(m.n) AS s
  FROM obs o JOIN months m USING (month, media_country) GROUP BY ALL),
pairs AS (SELECT m.month, m.media_country, m.tone AS tone, p.tone AS previous, p.month AS previous_month
  FROM months m JOIN months p ON p.media_country = m.media_country AND p.month = m.month - INTERVAL 1 MONTH),
compared AS (
  SELECT p.*, c.event_code, coalesce(x.s, 0) AS s1, coalesce(y.s, 0) AS s0, coalesce(x.t, y.t) AS t1, coalesce(y.t, x.t) AS t0
  FROM pairs p
  JOIN (SELECT DISTINCT media_country, event_code FROM codes) c USING (media_country)
  LEFT JOIN codes x ON x.month = p.month AND x.media_country = p.media_country AND x.event_code = c.event_code
  LEFT JOIN codes y ON y.month = p.previous_month AND y.media_country = p.media_country AND y.event_code = c.event_code
  WHERE x.s IS NOT NULL OR y.s IS NOT NULL)
SELECT month, media_country, any_value(tone) AS avg_tone, any_value(previous) AS previous_tone,
  sum((s1 - s0) * (t1 + t0) / 2) AS topic_effect, sum((t1 - t0) * (s1 + s0) / 2) AS wording_effect
FROM compared GROUP BY month, media_country"""

TOPIC_BURST_DRIVERS = f"""WITH bursts AS ({TOPIC_BURST_DETECTION}),
valued AS (
  SELECT event_code, date_added, unnest([
    {{'dimension': 'actor', 'value': actor1_country_code}},
    {{'dimension': 'place', 'value': event_geo_country_code}},
    {{'dimension': 'outlet', 'value': {_domain('source_url')}}}]) AS v FROM event_records)
SELECT b.date, b.event_code, v.v.dimension AS dimension, v.v.value AS value,
  count(*) FILTER (WHERE v.date_added = b.date) AS event_count,
  count(*) FILTER (WHERE v.date_added < b.date) / 28 AS baseline_mean,
  count(*) FILTER (WHERE v.date_added = b.date) - count(*) FILTER (WHERE v.date_added < b.date) / 28 AS excess
FROM bursts b JOIN valued v ON v.event_code = b.event_code AND v.date_added BETWEEN b.date - 28 AND b.date GROUP BY ALL"""


def _folded(domain: str) -> str:
    return f"replace(lower(regexp_replace({domain}, '^\\s+|\\s+$', '', 'g')), 'www.', '')"


EXTEND_DOMAIN_FILE = f"""WITH entries AS (
  SELECT {_folded('f[1]')} AS domain, arg_max(upper(regexp_replace(f[2], '^\\s+|\\s+$', '', 'g')), line_no) AS alpha2 FROM (
    SELECT line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM domain_lines)
  WHERE len(f) >= 2 AND f[2] <> '' GROUP BY 1),
targets AS (SELECT domain, event_count, {_folded('domain')} AS folded FROM ({UNMAPPED_DOMAIN_REPORT})
  WHERE NOT regexp_matches(domain, '[,\\r\\n]')),
matches AS (
  SELECT t.domain, t.event_count, e.domain AS matched_domain, e.alpha2,
    row_number() OVER (PARTITION BY t.domain ORDER BY length(e.domain) DESC) AS place
  FROM targets t JOIN entries e ON e.domain = t.folded OR (contains(e.domain, '.') AND ends_with(t.folded, '.' || e.domain)))
SELECT domain, matched_domain, alpha2, event_count FROM matches
WHERE place = 1 AND alpha2 IN (SELECT alpha2 FROM country_codes)"""

WITHDRAW_OUTLET = f"""WITH events AS (
  SELECT *, coalesce(host = 'newswire-central.example' OR ends_with(host, '.newswire-central.example'), false) AS gone
  FROM (SELECT *, lower({_host('source_url')}) AS host FROM ({_MEDIA}))),
topics AS (
  SELECT date_added AS date, event_code, count(*) FILTER (WHERE NOT gone) AS n, bool_or(gone) AS due
  FROM events WHERE date_added IS NOT NULL AND event_code IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT date, event_code, n, row_number() OVER (PARTITION BY date ORDER BY n DESC, event_code) AS position
  FROM topics WHERE n > 0 AND date IN (SELECT date FROM topics WHERE due)),
tones AS (
  SELECT day AS date, event_code, media_country, avg(avg_tone) FILTER (WHERE NOT gone) AS tone,
    count(*) FILTER (WHERE NOT gone) AS n, bool_or(gone) AS due
  FROM events WHERE day IS NOT NULL AND event_code IS NOT NULL AND avg_tone IS NOT NULL AND media_country IS NOT NULL GROUP BY ALL),
due AS (
  SELECT DISTINCT 'trending_topics' AS collection, date, NULL AS event_code FROM topics WHERE due
  UNION ALL SELECT DISTINCT 'events_' || event_code, date, event_code FROM tones WHERE due),
entries AS (
  SELECT 'trending_topics' AS collection, date, position, r.event_code || ' - ' || coalesce(c.label, 'null') AS entry, CAST(n AS DOUBLE) AS score
  FROM ranked r LEFT JOIN event_codes c ON c.event_code = r.event_code WHERE position <= 5
  UNION ALL
  SELECT 'events_' || event_code, date, row_number() OVER (PARTITION BY date, event_code ORDER BY media_country), media_country, tone
  FROM tones WHERE n > 0)
SELECT d.collection, strftime(d.date, '%Y-%m-%d') AS doc_id, CAST(coalesce(e.position, 0) AS INTEGER) AS position, e.entry, e.score
FROM due d LEFT JOIN entries e ON e.collection = d.collection AND e.date = d.date"""
