"""The video queries stated plainly in DuckDB SQL, over views named after the raw tables.

The tests compare each query with its statement here.
"""

_FIELDS = """video_id, title, published_at, channel_id, channel_title, category_id, trending_date,
    view_count, likes, dislikes, comment_count, comment_disabled, country"""
_TITLED_FIELDS = _FIELDS.replace("category_id,", "category_id, category_title,")
_COUNTRY = "split_part(string_split(file_path, '/')[-1], '_', 1)"

LANDED_FILE_INVENTORY = f"""
SELECT source_table, file_path, string_split(file_path, '/')[-1] AS file_name,
       if(ends_with(file_path, suffix), wanted, 'other') AS kind,
       if(ends_with(file_path, suffix), {_COUNTRY}, NULL) AS country,
       strlen(body) AS size_bytes
FROM (SELECT 'landed_files', 'trending', '_trending_data.csv', file_path, body FROM landed_files
      UNION ALL
      SELECT 'category_files', 'category', '_category_id.json', file_path, body FROM category_files
     ) files(source_table, wanted, suffix, file_path, body)
"""

_RECORDS = rf"""
WITH lines AS (
    SELECT file_path, unnest(regexp_extract_all(regexp_replace(body, '^[^\n]*', ''), '("[^"]*"|[^"\n])+')) AS line
    FROM landed_files WHERE ends_with(file_path, '_trending_data.csv')
), split AS (
    SELECT file_path, regexp_extract_all(rtrim(line, chr(13)) || ',', '((?:"[^"]*")+|[^,]*),', 1) AS raw
    FROM lines WHERE line != chr(13)
), fields AS (
    SELECT file_path, [if(x IN ('\N', 'NULL', 'NUL', ''), NULL, x)
                       FOR x IN [if(y LIKE '"%', replace(y[2:-2], '""', '"'), y) FOR y IN raw]] AS f,
           [if(regexp_full_match(x, '[+-]?[0-9]+'), x, NULL) FOR x IN f] AS whole,
           [if(regexp_full_match(x, '\d\d\d\d-\d\d-\d\d(T.*)?'), x[:10], NULL) FOR x IN f] AS days
    FROM split
)
SELECT f[1] AS video_id, f[2] AS title, try_cast(days[3] AS DATE) AS published_at, f[4] AS channel_id,
       f[5] AS channel_title, try_cast(whole[6] AS INT) AS category_id, try_cast(days[7] AS DATE) AS trending_date,
       try_cast(whole[8] AS BIGINT) AS view_count, try_cast(whole[9] AS BIGINT) AS likes,
       try_cast(whole[10] AS BIGINT) AS dislikes, try_cast(whole[11] AS BIGINT) AS comment_count,
       CASE lower(f[12]) WHEN 'true' THEN true WHEN 'false' THEN false END AS comment_disabled,
       {_COUNTRY} AS country, file_path,
       [x[1] FOR x IN [
           ('published_at', f[3], published_at IS NULL), ('category_id', f[6], category_id IS NULL),
           ('trending_date', f[7], trending_date IS NULL), ('view_count', f[8], view_count IS NULL),
           ('likes', f[9], likes IS NULL), ('dislikes', f[10], dislikes IS NULL),
           ('comment_count', f[11], comment_count IS NULL), ('comment_disabled', f[12], comment_disabled IS NULL)
       ] IF x[2] IS NOT NULL AND x[3]] AS bad
FROM fields
"""

TRENDING_CSV_INGEST = f"SELECT * EXCLUDE (bad) FROM ({_RECORDS}) WHERE len(bad) = 0"

TRENDING_REJECTED_RECORDS = f"""
SELECT country, file_path, field, count(*) AS n_rows
FROM (SELECT country, file_path, unnest(bad) AS field FROM ({_RECORDS})) GROUP BY ALL
"""

CATEGORY_JSON_FLATTEN = f"""
WITH entries AS (
    SELECT {_COUNTRY} AS country, unnest(json_extract(if(json_valid(body), body, '{{}}'), '$.items[*]')) AS entry
    FROM category_files WHERE ends_with(file_path, '_category_id.json')
), titles AS (
    SELECT country, json_extract_string(entry, '$.id') AS id, unnest(json_extract_string(entry, '$.*.title')) AS title
    FROM entries
)
SELECT country, try_cast(id AS INT) AS category_id, title AS category_title
FROM titles WHERE regexp_full_match(id, '-?[0-9]+') AND category_id IS NOT NULL AND title IS NOT NULL
"""

CATEGORY_TITLE_AUDIT = f"""
WITH categories AS ({CATEGORY_JSON_FLATTEN})
SELECT 'repeated_entry' AS finding, country, category_id, category_title, count(*) AS n_rows
FROM categories GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'repeated_title', country, NULL, category_title, count(*) FROM categories GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'single_title', min(country), min(category_id), category_title, count(*)
FROM categories GROUP BY ALL HAVING count(*) = 1
"""

_TITLES = f"SELECT country, category_id, min(category_title) AS known FROM ({CATEGORY_JSON_FLATTEN}) GROUP BY ALL"


def _ranked_entries_sql(entries: str) -> str:
    return f"""
    SELECT *, coalesce(known, category_id::VARCHAR) AS category_title,
           md5(to_json([video_id, trending_date::VARCHAR, country])) AS id,
           row_number() OVER (
               PARTITION BY video_id, trending_date, country
               ORDER BY view_count DESC, title DESC, published_at DESC, channel_id DESC, channel_title DESC,
                        category_id DESC, likes DESC, dislikes DESC, comment_count DESC, comment_disabled DESC
           )::INT AS dup_number
    FROM {entries} LEFT JOIN ({_TITLES}) USING (country, category_id) WHERE video_id != '#NAME?'"""


TRENDING_CURATE = f"SELECT id, {_TITLED_FIELDS} FROM ({_ranked_entries_sql('trending_videos')}) WHERE dup_number = 1"

TRENDING_DUPLICATES = f"SELECT {_TITLED_FIELDS}, dup_number FROM ({_ranked_entries_sql('trending_videos')}) WHERE dup_number > 1"

TRENDING_MISSING_CHANNELS = (
    f"SELECT * FROM ({TRENDING_CURATE}) WHERE channel_title IS NULL"
)

TRENDING_SUPERSEDED_VERSIONS = f"""
SELECT {_FIELDS} FROM ({TRENDING_DUPLICATES}) EXCEPT SELECT {_FIELDS} FROM ({TRENDING_CURATE})
"""

TRENDING_STREAM_CURATE = f"SELECT {_TITLED_FIELDS} FROM ({_ranked_entries_sql(f'({TRENDING_CSV_INGEST})')}) WHERE dup_number = 1"

TRENDING_UPSERT = f"""
WITH everything AS (SELECT {_FIELDS} FROM trending_videos UNION ALL SELECT {_FIELDS} FROM ({TRENDING_CSV_INGEST})),
rebuilt AS (SELECT {_TITLED_FIELDS} FROM ({_ranked_entries_sql("everything")}) WHERE dup_number = 1),
earlier AS (SELECT {_TITLED_FIELDS} FROM ({TRENDING_CURATE}))
SELECT r.*, CASE WHEN e.video_id IS NULL THEN 'inserted' WHEN r IS DISTINCT FROM e THEN 'updated'
                 ELSE 'unchanged' END AS merge_result
FROM rebuilt r LEFT JOIN earlier e
  ON r.video_id = e.video_id AND r.country = e.country AND r.trending_date IS NOT DISTINCT FROM e.trending_date
"""

TRENDING_QUALITY_AUDIT = f"""
SELECT country, count(*) AS n_loaded, count(*) FILTER (usable IS NOT TRUE) AS n_bad_id,
       count(*) FILTER (usable) - count(DISTINCT (video_id, trending_date)) FILTER (usable) AS n_duplicate,
       count(DISTINCT (video_id, trending_date)) FILTER (usable) AS n_final,
       count(*) - count(channel_title) AS n_no_channel, count(*) - count(known) AS n_untitled,
       coalesce(array_to_string(list_sort(list(DISTINCT category_id) FILTER (known IS NULL)), ','), '') AS untitled_ids
FROM (SELECT *, video_id != '#NAME?' AS usable FROM trending_videos) LEFT JOIN ({_TITLES}) USING (country, category_id)
GROUP BY country
"""

TOP_VIDEOS_BY_COUNTRY = f"""
SELECT *, rank() OVER (PARTITION BY country ORDER BY view_count DESC)::INT AS rk
FROM ({TRENDING_CURATE}) WHERE category_title = 'Sports' AND trending_date = '2021-10-17' QUALIFY rk <= 3
"""

KEYWORD_VIDEOS_BY_COUNTRY = f"""
SELECT country, count(DISTINCT video_id) AS n_videos FROM ({TRENDING_CURATE}) WHERE contains(title, 'BTS') GROUP BY ALL
"""


def _percent_sql(part: str, whole: str) -> str:
    hundredths = f"(20000 * abs({part}::HUGEINT) + abs({whole})) // nullif(2 * abs({whole}::HUGEINT), 0)"
    return f"try_cast(({hundredths})::DECIMAL(30,0) * 0.01 * sign({part}) * sign({whole}) AS DECIMAL(9,2))"


MONTHLY_TOP_VIDEO = f"""
SELECT country, strftime(trending_date, '%Y-%m-01') AS year_month, video_id, trending_date, title, channel_title,
       category_title, view_count, {_percent_sql("likes", "view_count")} AS likes_ratio
FROM ({TRENDING_CURATE}) WHERE trending_date IS NOT NULL
QUALIFY view_count = max(view_count) OVER (PARTITION BY country, year_month)
"""

TOP_CATEGORY_SHARE = f"""
WITH final AS ({TRENDING_CURATE}),
titled AS (SELECT * FROM final WHERE category_title IS NOT NULL),
local AS (SELECT country, category_title, count(DISTINCT video_id) AS category_videos FROM titled GROUP BY ALL),
overall AS (SELECT category_title, count(DISTINCT video_id) AS n FROM titled GROUP BY ALL),
leaders AS (
    SELECT 'overall' AS scope, * FROM local
    WHERE category_title IN (SELECT category_title FROM overall QUALIFY n = max(n) OVER ())
    UNION ALL
    SELECT 'country', * FROM local QUALIFY category_videos = max(category_videos) OVER (PARTITION BY country)
)
SELECT *, {_percent_sql("category_videos", "country_videos")} AS percentage
FROM leaders JOIN (SELECT country, count(DISTINCT video_id) AS country_videos FROM final GROUP BY ALL) USING (country)
"""

TOP_CHANNEL = f"""
SELECT * FROM (SELECT channel_title, count(DISTINCT video_id) AS n_videos FROM ({TRENDING_CURATE}) GROUP BY ALL)
QUALIFY n_videos = max(n_videos) OVER ()
"""

_COMPETING = f"(SELECT * FROM ({TRENDING_CURATE}) WHERE category_title NOT IN ('Music', 'Entertainment'))"

CATEGORY_RANKING = f"""
SELECT category_title, count(*) AS n_rows, rank() OVER (ORDER BY n_rows DESC)::INT AS rank_by_rows,
       count(DISTINCT video_id) AS n_videos, rank() OVER (ORDER BY n_videos DESC)::INT AS rank_by_videos
FROM {_COMPETING} GROUP BY category_title
"""

_REACH = """count(DISTINCT video_id) AS n_videos, count(DISTINCT channel_title) AS n_channels,
    100 * n_channels / n_videos AS channels_per_100"""

CATEGORY_CHANNEL_RATIO = f"""
SELECT category_title, {_REACH}, rank() OVER (ORDER BY n_videos DESC)::INT AS rk
FROM {_COMPETING} GROUP BY category_title
"""

COUNTRY_CATEGORY_LEADERS = f"""
SELECT country, category_title, {_REACH}, rank() OVER (PARTITION BY country ORDER BY n_videos DESC)::INT AS rk
FROM {_COMPETING} GROUP BY country, category_title QUALIFY rk <= 3
"""
