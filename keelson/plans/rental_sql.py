"""Reference SQL for the rental jobs, written for DuckDB over the raw feeds.

Each constant states, independently of the DataFrame code, what one job
returns; the tests run it over the raw tables (registered as views under their
own names) and compare. The loaded tables are spelled out once, as CTEs, and
prefixed to every question.
"""

LOADED_TABLES_CTES = r"""
WITH
sailor_conflicts AS (
    SELECT sid FROM (SELECT DISTINCT sid, sname, rating, age FROM sailors)
    WHERE sid IS NOT NULL GROUP BY sid HAVING count(*) >= 2
),
loaded_sailors AS (
    SELECT DISTINCT sid, sname, rating, age FROM sailors
    WHERE sid IS NOT NULL
      AND sid NOT IN (SELECT sid FROM sailor_conflicts)
      AND (sname IS NULL OR length(sname) <= 20)
),
boat_conflicts AS (
    SELECT bid FROM (SELECT DISTINCT bid, bname, color, length FROM boats)
    WHERE bid IS NOT NULL GROUP BY bid HAVING count(*) >= 2
),
loaded_boats AS (
    SELECT DISTINCT bid, bname, color, length FROM boats
    WHERE bid IS NOT NULL
      AND bid NOT IN (SELECT bid FROM boat_conflicts)
      AND (bname IS NULL OR length(bname) <= 20)
      AND (color IS NULL OR length(color) <= 20)
),
reserve_conflicts AS (
    SELECT rsrvid FROM (SELECT DISTINCT rsrvid, sid, bid, day FROM reserves)
    WHERE rsrvid IS NOT NULL GROUP BY rsrvid HAVING count(*) >= 2
),
reserve_days AS (
    SELECT *,
        CASE WHEN regexp_full_match(day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN
            try_cast(printf('%04d-%02d-%02d',
                try_cast(split_part(day, '/', 1) AS INTEGER),
                try_cast(split_part(day, '/', 2) AS INTEGER),
                try_cast(split_part(day, '/', 3) AS INTEGER)) AS DATE)
        END AS day_date
    FROM reserves
),
loaded_reserves AS (
    SELECT DISTINCT rsrvid, sid, bid, CAST(day_date AS TIMESTAMP) AS day FROM reserve_days
    WHERE rsrvid IS NOT NULL
      AND rsrvid NOT IN (SELECT rsrvid FROM reserve_conflicts)
      AND (day IS NULL OR day_date IS NOT NULL)
      AND (sid IS NULL OR sid IN (SELECT sid FROM loaded_sailors))
      AND (bid IS NULL OR bid IN (SELECT bid FROM loaded_boats))
),
review_days AS (
    SELECT *,
        CASE WHEN regexp_full_match(day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN
            try_cast(printf('%04d-%02d-%02d',
                try_cast(split_part(day, '/', 1) AS INTEGER),
                try_cast(split_part(day, '/', 2) AS INTEGER),
                try_cast(split_part(day, '/', 3) AS INTEGER)) AS DATE)
        END AS day_date
    FROM reviews
),
loaded_reviews AS (
    SELECT DISTINCT rsrvid, contents,
        CAST(regexp_extract(rating, '^\s*(-?[0-9](\.[0-9])?)\s*$', 1) AS DECIMAL(2,1)) AS rating,
        CAST(day_date AS TIMESTAMP) AS day
    FROM review_days
    WHERE rsrvid IS NOT NULL AND contents IS NOT NULL AND rating IS NOT NULL AND day IS NOT NULL
      AND length(contents) <= 160
      AND day_date IS NOT NULL
      AND regexp_full_match(rating, '\s*-?[0-9](\.[0-9])?\s*')
      AND rsrvid IN (SELECT rsrvid FROM loaded_reserves)
)
"""


def _mean5(total_tenths: str, n: str) -> str:
    """Exact half-up mean of ratings to 5 places, from their sum in tenths and count."""
    return (
        f"CAST(sign({total_tenths}) * floor((abs({total_tenths}) * 20000 + {n}) / (2 * {n})) "
        f"/ 100000.0 AS DECIMAL(6,5))"
    )


def with_loaded(body: str) -> str:
    """Prefix the loaded-table CTEs; a body's own ``WITH`` list (or ``, name AS`` list) is appended."""
    stripped = body.lstrip()
    if stripped.upper().startswith("WITH "):
        return LOADED_TABLES_CTES.rstrip() + ",\n" + stripped[5:]
    if stripped.startswith(","):
        return LOADED_TABLES_CTES.rstrip() + stripped
    return LOADED_TABLES_CTES + body


RESERVATIONS_PER_BOAT_SQL = with_loaded("""
SELECT b.bid, b.bname, c.counts
FROM loaded_boats b JOIN (SELECT bid, count(*) AS counts FROM loaded_reserves WHERE bid IS NOT NULL GROUP BY bid) c
USING (bid)
""")

SAILORS_ALL_RED_BOATS_SQL = with_loaded("""
SELECT s.sid, s.sname FROM loaded_sailors s
JOIN (
    SELECT r.sid FROM (SELECT DISTINCT sid, bid FROM loaded_reserves WHERE sid IS NOT NULL) r
    JOIN loaded_boats b ON r.bid = b.bid AND b.color = 'red'
    GROUP BY r.sid
    HAVING count(*) = (SELECT count(*) FROM loaded_boats WHERE color = 'red')
) w ON s.sid = w.sid
""")

SAILORS_ALL_BOATS_PER_COLOUR_SQL = with_loaded("""
SELECT h.color, s.sid, s.sname
FROM (
    SELECT b.color, r.sid, count(*) AS have
    FROM (SELECT DISTINCT sid, bid FROM loaded_reserves WHERE sid IS NOT NULL AND bid IS NOT NULL) r
    JOIN loaded_boats b ON r.bid = b.bid
    WHERE b.color IS NOT NULL
    GROUP BY b.color, r.sid
) h
JOIN (SELECT color, count(*) AS need FROM loaded_boats WHERE color IS NOT NULL GROUP BY color) n
  ON h.color = n.color AND h.have = n.need
JOIN loaded_sailors s ON s.sid = h.sid
""")

SAILORS_ONLY_RED_BOATS_SQL = with_loaded("""
SELECT s.sid, s.sname FROM loaded_sailors s
WHERE EXISTS (SELECT 1 FROM loaded_reserves r WHERE r.sid = s.sid)
  AND NOT EXISTS (
    SELECT 1 FROM loaded_reserves r JOIN loaded_boats b ON r.bid = b.bid
    WHERE r.sid = s.sid AND b.color IS NOT NULL AND b.color <> 'red')
ORDER BY s.sid
""")

MOST_RESERVED_BOATS_SQL = with_loaded("""
WITH counts AS (SELECT bid, count(*) AS n FROM loaded_reserves GROUP BY bid)
SELECT b.bid, b.bname FROM counts c JOIN loaded_boats b ON c.bid = b.bid
WHERE c.n = (SELECT max(n) FROM counts)
""")

SAILORS_NEVER_RED_BOAT_SQL = with_loaded("""
SELECT s.sid, s.sname FROM loaded_sailors s
WHERE NOT EXISTS (
    SELECT 1 FROM loaded_reserves r JOIN loaded_boats b ON r.bid = b.bid
    WHERE r.sid = s.sid AND b.color = 'red')
""")

MEAN_AGE_TOP_RATING_SQL = with_loaded("""
SELECT avg(CAST(age AS DOUBLE)) AS avg_age FROM loaded_sailors WHERE rating = 10 AND age IS NOT NULL
""")

YOUNGEST_SAILORS_PER_RATING_SQL = with_loaded("""
SELECT s.rating, s.sid, s.sname, s.age FROM loaded_sailors s
JOIN (SELECT rating, min(age) AS age FROM loaded_sailors
      WHERE rating IS NOT NULL AND age IS NOT NULL GROUP BY rating) m
  ON s.rating = m.rating AND s.age = m.age
ORDER BY s.rating, s.sid
""")

TOP_RENTERS_PER_BOAT_SQL = with_loaded("""
WITH c AS (SELECT bid, sid, count(*) AS n FROM loaded_reserves WHERE bid IS NOT NULL GROUP BY bid, sid),
     m AS (SELECT bid, max(n) AS n FROM c GROUP BY bid)
SELECT c.bid, c.sid, s.sname FROM c JOIN m ON c.bid = m.bid AND c.n = m.n
JOIN loaded_sailors s ON s.sid = c.sid
ORDER BY c.bid, c.sid
""")

MEAN_REVIEW_RATING_SQL = with_loaded(f"""
SELECT CASE WHEN count(*) > 0 THEN {_mean5("sum(CAST(rating * 10 AS BIGINT))", "count(*)")} END AS avg_rating
FROM loaded_reviews
""")

ONE_STAR_REVIEW_TEXTS_SQL = with_loaded("""
SELECT contents FROM loaded_reviews WHERE rating = 1.0 ORDER BY rsrvid
""")

MEAN_RATING_PER_COLOUR_SQL = with_loaded(f"""
SELECT b.color, {_mean5("sum(CAST(v.rating * 10 AS BIGINT))", "count(*)")} AS avg_rating
FROM loaded_reviews v JOIN loaded_reserves r ON v.rsrvid = r.rsrvid
JOIN loaded_boats b ON r.bid = b.bid
GROUP BY b.color
""")

SAILOR_BOAT_PAIR_COUNTS_SQL = with_loaded("""
SELECT sid, bid, count(*) AS reservations FROM loaded_reserves GROUP BY sid, bid
""")

DISTINCT_BOATS_RESERVED_SQL = with_loaded("""
SELECT
    (SELECT count(DISTINCT bid) FROM loaded_reserves) AS boats_reserved,
    (SELECT count(DISTINCT r.bid) FROM loaded_reserves r JOIN loaded_boats b ON r.bid = b.bid
     WHERE b.color = 'red') AS red_boats_reserved,
    (SELECT count(*) FROM loaded_boats WHERE color = 'red') AS red_boats
""")

MEAN_RATING_PER_BOAT_SQL = with_loaded(f"""
SELECT r.bid, count(*) AS reviews, {_mean5("sum(CAST(v.rating * 10 AS BIGINT))", "count(*)")} AS avg_rating
FROM loaded_reviews v JOIN loaded_reserves r ON v.rsrvid = r.rsrvid
WHERE r.bid IS NOT NULL
GROUP BY r.bid
""")

MIN_AGE_PER_RATING_SQL = with_loaded("""
SELECT rating, min(age) AS min_age, count(*) AS sailors FROM loaded_sailors GROUP BY rating
""")

MAX_RENTER_COUNT_PER_BOAT_SQL = with_loaded("""
SELECT bid, max(n) AS max_count, count(sid) AS renters
FROM (SELECT bid, sid, count(*) AS n FROM loaded_reserves WHERE bid IS NOT NULL GROUP BY bid, sid)
GROUP BY bid
""")

UNREVIEWED_RESERVATIONS_SQL = with_loaded("""
SELECT rsrvid, sid, bid, day FROM loaded_reserves
WHERE rsrvid NOT IN (SELECT rsrvid FROM loaded_reviews)
""")

UNREVIEWED_SAILOR_BOAT_PAIRS_SQL = with_loaded("""
SELECT DISTINCT l.sid, l.bid FROM loaded_reserves l
WHERE NOT EXISTS (
    SELECT 1 FROM loaded_reserves p
    WHERE p.rsrvid IN (SELECT rsrvid FROM loaded_reviews)
      AND (p.sid = l.sid OR p.sid IS NULL OR l.sid IS NULL)
      AND (p.bid = l.bid OR p.bid IS NULL OR l.bid IS NULL))
""")

REVIEWS_ENRICHED_SQL = with_loaded("""
SELECT v.rsrvid, v.contents, v.rating, v.day AS review_day, r.sid, r.bid, r.day AS reserve_day,
       s.sname, s.rating AS sailor_rating, s.age, b.bname, b.color
FROM loaded_reviews v JOIN loaded_reserves r ON v.rsrvid = r.rsrvid
LEFT JOIN loaded_sailors s ON r.sid = s.sid
LEFT JOIN loaded_boats b ON r.bid = b.bid
""")

LONGEST_BOATS_SQL = with_loaded("""
SELECT bid, bname, color, length FROM loaded_boats
WHERE length = (SELECT max(length) FROM loaded_boats)
""")

BOATS_NEVER_RESERVED_SQL = with_loaded("""
SELECT bid, bname, color FROM loaded_boats b
WHERE NOT EXISTS (SELECT 1 FROM loaded_reserves r WHERE r.bid = b.bid)
""")

TOP_BOATS_PER_COLOUR_SQL = with_loaded("""
WITH f AS (
    SELECT b.color, b.bid, b.bname, count(r.rsrvid) AS reservations
    FROM loaded_boats b LEFT JOIN loaded_reserves r ON r.bid = b.bid
    GROUP BY b.color, b.bid, b.bname
)
SELECT f.color, f.bid, f.bname, f.reservations FROM f
JOIN (SELECT color, max(reservations) AS m FROM f GROUP BY color) g
  ON f.color IS NOT DISTINCT FROM g.color AND f.reservations = g.m
""")

SAILOR_ACTIVITY_SUMMARY_SQL = with_loaded("""
SELECT s.sid, s.sname, count(*) AS reservations, count(DISTINCT r.bid) AS boats,
       min(r.day) AS first_day, max(r.day) AS last_day,
       CAST(coalesce(sum(v.n), 0) AS BIGINT) AS reviews
FROM loaded_reserves r
JOIN loaded_sailors s ON s.sid = r.sid
LEFT JOIN (SELECT rsrvid, count(*) AS n FROM loaded_reviews GROUP BY rsrvid) v ON v.rsrvid = r.rsrvid
GROUP BY s.sid, s.sname
""")

BOAT_REVIEW_SUMMARY_SQL = with_loaded(f"""
WITH per_res AS (
    SELECT r.bid, r.sid, r.rsrvid, v.n, v.t
    FROM loaded_reserves r
    LEFT JOIN (SELECT rsrvid, count(*) AS n, sum(CAST(rating * 10 AS BIGINT)) AS t
               FROM loaded_reviews GROUP BY rsrvid) v ON v.rsrvid = r.rsrvid
)
SELECT b.bid, b.bname, b.color,
       count(p.rsrvid) AS reservations, count(DISTINCT p.sid) AS renters,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS reviews,
       CASE WHEN coalesce(sum(p.n), 0) > 0 THEN {_mean5("sum(p.t)", "sum(p.n)")} END AS avg_rating
FROM loaded_boats b LEFT JOIN per_res p ON p.bid = b.bid
GROUP BY b.bid, b.bname, b.color
""")

COLOURS_PER_SAILOR_SQL = with_loaded("""
SELECT r.sid, count(DISTINCT b.color) AS colours,
       count(DISTINCT b.color) = (SELECT count(DISTINCT color) FROM loaded_boats) AS all_colours
FROM loaded_reserves r JOIN loaded_boats b ON r.bid = b.bid
WHERE r.sid IS NOT NULL AND b.color IS NOT NULL
GROUP BY r.sid
""")

MULTI_REVIEW_RESERVATIONS_SQL = with_loaded("""
SELECT rsrvid, count(*) AS reviews, min(rating) AS min_rating, max(rating) AS max_rating
FROM loaded_reviews GROUP BY rsrvid HAVING count(*) >= 2
""")

LOADED_SAILORS_SQL = with_loaded("SELECT * FROM loaded_sailors")
LOADED_BOATS_SQL = with_loaded("SELECT * FROM loaded_boats")
LOADED_RESERVES_SQL = with_loaded("SELECT * FROM loaded_reserves")
LOADED_REVIEWS_SQL = with_loaded("SELECT * FROM loaded_reviews")

MERGED_RESERVATIONS_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY rsrvid
        ORDER BY recorded_at DESC, bid DESC NULLS LAST, sid DESC NULLS LAST, day DESC NULLS LAST) AS rn
    FROM reserves WHERE rsrvid IS NOT NULL
)
SELECT rsrvid, sid, bid,
    CAST(CASE WHEN regexp_full_match(day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN
        try_cast(printf('%04d-%02d-%02d',
            try_cast(split_part(day, '/', 1) AS INTEGER),
            try_cast(split_part(day, '/', 2) AS INTEGER),
            try_cast(split_part(day, '/', 3) AS INTEGER)) AS DATE) END AS TIMESTAMP) AS day,
    recorded_at
FROM ranked WHERE rn = 1
"""

KEY_VIOLATIONS_SAILORS_SQL = """
SELECT sid, count(*) AS rows, count(DISTINCT (sname, rating, age)) AS versions
FROM sailors GROUP BY sid HAVING count(*) >= 2 OR sid IS NULL
"""

KEY_VIOLATIONS_RESERVES_SQL = """
SELECT rsrvid, count(*) AS rows, count(DISTINCT (sid, bid, day)) AS versions,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
FROM reserves GROUP BY rsrvid HAVING count(*) >= 2 OR rsrvid IS NULL
"""

KEY_VIOLATIONS_REVIEWS_SQL = """
SELECT rsrvid, contents, rating, day, count(*) AS rows,
       (rsrvid IS NULL OR contents IS NULL OR rating IS NULL OR day IS NULL) AS has_null
FROM reviews GROUP BY rsrvid, contents, rating, day
HAVING count(*) >= 2 OR rsrvid IS NULL OR contents IS NULL OR rating IS NULL OR day IS NULL
"""

ORPHAN_RESERVATIONS_SQL = """
SELECT DISTINCT rsrvid, sid, bid,
    CASE WHEN s_missing AND b_missing THEN 'both' WHEN s_missing THEN 'sid' ELSE 'bid' END AS missing
FROM (
    SELECT rsrvid, sid, bid,
        (sid IS NOT NULL AND sid NOT IN (SELECT sid FROM sailors WHERE sid IS NOT NULL)) AS s_missing,
        (bid IS NOT NULL AND bid NOT IN (SELECT bid FROM boats WHERE bid IS NOT NULL)) AS b_missing
    FROM reserves
) WHERE s_missing OR b_missing
"""

ORPHAN_REVIEWS_SQL = """
SELECT rsrvid, count(*) AS reviews FROM reviews
WHERE rsrvid IS NOT NULL AND rsrvid NOT IN (SELECT rsrvid FROM reserves WHERE rsrvid IS NOT NULL)
GROUP BY rsrvid
"""

DOMAIN_VIOLATIONS_SAILORS_SQL = """
SELECT sid, sname, CAST(length(sname) AS INTEGER) AS name_length FROM sailors WHERE length(sname) > 20
"""

DOMAIN_VIOLATIONS_BOATS_SQL = """
SELECT bid, 'bname' AS column_name, bname AS value, CAST(length(bname) AS INTEGER) AS value_length
FROM boats WHERE length(bname) > 20
UNION ALL
SELECT bid, 'color', color, CAST(length(color) AS INTEGER) FROM boats WHERE length(color) > 20
"""

_DAY_OK = """(regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') AND
    try_cast(printf('%04d-%02d-%02d',
        try_cast(split_part({c}, '/', 1) AS INTEGER),
        try_cast(split_part({c}, '/', 2) AS INTEGER),
        try_cast(split_part({c}, '/', 3) AS INTEGER)) AS DATE) IS NOT NULL)"""

DOMAIN_VIOLATIONS_RESERVES_SQL = f"""
SELECT rsrvid, day, recorded_at FROM reserves
WHERE day IS NOT NULL AND NOT coalesce({_DAY_OK.format(c="day")}, false)
"""

DOMAIN_VIOLATIONS_REVIEWS_SQL = rf"""
SELECT rsrvid, 'contents' AS column_name, contents AS value FROM reviews WHERE length(contents) > 160
UNION ALL
SELECT rsrvid, 'rating', rating FROM reviews
WHERE rating IS NOT NULL AND NOT regexp_full_match(rating, '\s*-?[0-9](\.[0-9])?\s*')
UNION ALL
SELECT rsrvid, 'day', day FROM reviews
WHERE day IS NOT NULL AND NOT coalesce({_DAY_OK.format(c="day")}, false)
"""

FEED_LATENESS_BY_MONTH_SQL = f"""
WITH d AS (
    SELECT CAST(try_cast(printf('%04d-%02d-%02d',
            try_cast(split_part(day, '/', 1) AS INTEGER),
            try_cast(split_part(day, '/', 2) AS INTEGER),
            try_cast(split_part(day, '/', 3) AS INTEGER)) AS DATE) AS TIMESTAMP) AS d, recorded_at
    FROM reserves WHERE day IS NOT NULL AND coalesce({_DAY_OK.format(c="day")}, false)
)
SELECT date_trunc('month', d) AS month, count(*) AS rows,
       count(*) FILTER (WHERE recorded_at >= d + INTERVAL 1 DAY) AS late_rows,
       CAST(max(CASE WHEN recorded_at >= d + INTERVAL 1 DAY
                THEN floor(date_diff('microsecond', d, recorded_at) / 86400000000.0) END) AS INTEGER) AS max_late_days
FROM d GROUP BY 1
"""

DAILY_RESERVATIONS_SQL = (
    "WITH merged AS ("
    + MERGED_RESERVATIONS_SQL
    + ")\nSELECT day, count(DISTINCT rsrvid) AS reservations FROM merged WHERE day IS NOT NULL GROUP BY day\n"
)

# Reviews need a known reservation here, not a loaded one.
MATCHED_REVIEWS_SQL = (
    LOADED_TABLES_CTES.replace("      AND rsrvid IN (SELECT rsrvid FROM loaded_reserves)\n", "")
    + ", merged AS ("
    + MERGED_RESERVATIONS_SQL
    + ")\nSELECT v.rsrvid, v.contents, v.rating, v.day, m.sid, m.bid FROM loaded_reviews v JOIN merged m ON v.rsrvid = m.rsrvid\n"
)

CASCADE_DELETE_GOLD_BOATS_SQL = with_loaded("""
, gone_boats AS (SELECT bid FROM loaded_boats WHERE color = 'gold'),
gone_reserves AS (SELECT rsrvid FROM loaded_reserves WHERE bid IN (SELECT bid FROM gone_boats))
SELECT 'boats' AS table_name, bid AS row_key FROM gone_boats
UNION ALL
SELECT 'reserves', rsrvid FROM gone_reserves
UNION ALL
SELECT 'reviews', rsrvid FROM loaded_reviews WHERE rsrvid IN (SELECT rsrvid FROM gone_reserves)
""")

BOAT_RESERVATION_LISTS_SQL = with_loaded("""
SELECT b.bid, b.bname, b.color,
       coalesce(list({'rsrvid': r.rsrvid, 'sid': r.sid, 'day': r.day} ORDER BY r.rsrvid)
                FILTER (WHERE r.rsrvid IS NOT NULL), []) AS reservations
FROM loaded_boats b LEFT JOIN loaded_reserves r ON r.bid = b.bid
GROUP BY b.bid, b.bname, b.color
""")

_REVIEW_SCORE_OK = r"regexp_full_match(rating, '\s*-?[0-9](\.[0-9])?\s*')"

LOAD_RENTAL_TABLE_COUNTS_SQL = with_loaded(f"""
, sailor_rejects AS (
    SELECT count(*) AS n FROM sailors
    WHERE sid IS NULL OR sid IN (SELECT sid FROM sailor_conflicts) OR length(sname) > 20
),
boat_rejects AS (
    SELECT count(*) AS n FROM boats
    WHERE bid IS NULL OR bid IN (SELECT bid FROM boat_conflicts) OR length(bname) > 20 OR length(color) > 20
),
reserve_rejects AS (
    SELECT count(*) AS n FROM reserve_days
    WHERE rsrvid IS NULL OR rsrvid IN (SELECT rsrvid FROM reserve_conflicts)
       OR (day IS NOT NULL AND day_date IS NULL)
       OR (sid IS NOT NULL AND sid NOT IN (SELECT sid FROM loaded_sailors))
       OR (bid IS NOT NULL AND bid NOT IN (SELECT bid FROM loaded_boats))
),
review_rejects AS (
    SELECT count(*) AS n FROM review_days
    WHERE rsrvid IS NULL OR contents IS NULL OR rating IS NULL OR day IS NULL
       OR length(contents) > 160 OR day_date IS NULL OR NOT {_REVIEW_SCORE_OK}
       OR rsrvid NOT IN (SELECT rsrvid FROM loaded_reserves)
)
SELECT 'sailors' AS table_name, (SELECT count(*) FROM sailors) AS rows_read,
       (SELECT count(*) FROM loaded_sailors) AS rows_loaded, (SELECT n FROM sailor_rejects) AS rows_rejected
UNION ALL
SELECT 'boats', (SELECT count(*) FROM boats), (SELECT count(*) FROM loaded_boats), (SELECT n FROM boat_rejects)
UNION ALL
SELECT 'reserves', (SELECT count(*) FROM reserves), (SELECT count(*) FROM loaded_reserves), (SELECT n FROM reserve_rejects)
UNION ALL
SELECT 'reviews', (SELECT count(*) FROM reviews), (SELECT count(*) FROM loaded_reviews), (SELECT n FROM review_rejects)
""")

REJECTION_REASONS_SQL = with_loaded(f"""
SELECT 'sailors' AS table_name, sid AS row_key,
    CASE WHEN sid IS NULL THEN 'null_key'
         WHEN sid IN (SELECT sid FROM sailor_conflicts) THEN 'duplicate_key'
         WHEN length(sname) > 20 THEN 'too_long' END AS reason
FROM sailors
UNION ALL
SELECT 'boats', bid,
    CASE WHEN bid IS NULL THEN 'null_key'
         WHEN bid IN (SELECT bid FROM boat_conflicts) THEN 'duplicate_key'
         WHEN length(bname) > 20 OR length(color) > 20 THEN 'too_long' END
FROM boats
UNION ALL
SELECT 'reserves', rsrvid,
    CASE WHEN rsrvid IS NULL THEN 'null_key'
         WHEN rsrvid IN (SELECT rsrvid FROM reserve_conflicts) THEN 'duplicate_key'
         WHEN day IS NOT NULL AND day_date IS NULL THEN 'bad_date'
         WHEN (sid IS NOT NULL AND sid NOT IN (SELECT sid FROM loaded_sailors))
           OR (bid IS NOT NULL AND bid NOT IN (SELECT bid FROM loaded_boats)) THEN 'orphan' END
FROM reserve_days
UNION ALL
SELECT 'reviews', rsrvid,
    CASE WHEN rsrvid IS NULL OR contents IS NULL OR rating IS NULL OR day IS NULL THEN 'null_key'
         WHEN length(contents) > 160 THEN 'too_long'
         WHEN day_date IS NULL THEN 'bad_date'
         WHEN NOT {_REVIEW_SCORE_OK} THEN 'bad_rating'
         WHEN rsrvid NOT IN (SELECT rsrvid FROM loaded_reserves) THEN 'orphan' END
FROM review_days
""")

CLUB_MONTHLY_REPORT_SQL = with_loaded(f"""
, outings AS (
    SELECT r.*, date_trunc('month', r.day) AS month, b.color,
        min(date_trunc('month', r.day)) OVER (PARTITION BY r.sid) AS first_month
    FROM loaded_reserves r LEFT JOIN loaded_boats b USING (bid) WHERE r.day IS NOT NULL
),
reviewed AS (
    SELECT o.*, v.rating FROM outings o LEFT JOIN loaded_reviews v USING (rsrvid)
),
report AS (
    SELECT month, color, grouping(color) = 1 AS is_total, count(DISTINCT rsrvid) AS reservations,
        count(DISTINCT sid) AS sailors, count(DISTINCT sid) FILTER (WHERE first_month = month) AS new_sailors,
        count(DISTINCT bid) AS boats, count(rating) AS reviews, CAST(sum(rating * 10) AS BIGINT) AS tenths
    FROM reviewed GROUP BY GROUPING SETS ((month, color), (month))
)
SELECT CAST(month AS TIMESTAMP) AS month, color, is_total, reservations, sailors, new_sailors, boats, reviews,
    CASE WHEN reviews > 0 THEN {_mean5("tenths", "reviews")} END AS avg_rating
FROM report
""")

DOUBLE_BOOKED_RESERVATIONS_SQL = with_loaded("""
SELECT r.rsrvid, r.sid, r.bid, r.day, n.bookings, f.booked_at,
    row_number() OVER (PARTITION BY r.bid, r.day ORDER BY f.booked_at, r.rsrvid) AS place
FROM loaded_reserves r
JOIN (SELECT bid, day, count(*) AS bookings FROM loaded_reserves GROUP BY bid, day HAVING count(*) > 1) n
    ON r.bid = n.bid AND r.day = n.day
JOIN (SELECT rsrvid, min(recorded_at) AS booked_at FROM reserves GROUP BY rsrvid) f ON f.rsrvid = r.rsrvid
""")

RESERVATION_HISTORY_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY rsrvid, recorded_at
        ORDER BY bid DESC NULLS LAST, sid DESC NULLS LAST, day DESC NULLS LAST) AS rn
    FROM reserves
),
versions AS (
    SELECT rsrvid, recorded_at, sid, bid,
        CAST(CASE WHEN regexp_full_match(day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN
            try_strptime(day, '%Y/%m/%d') END AS TIMESTAMP) AS day
    FROM ranked WHERE rn = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY rsrvid ORDER BY recorded_at) AS n FROM versions
),
starts AS (
    SELECT a.* FROM numbered a LEFT JOIN numbered b ON a.rsrvid = b.rsrvid AND a.n = b.n + 1
    WHERE b.n IS NULL OR a.sid IS DISTINCT FROM b.sid OR a.bid IS DISTINCT FROM b.bid OR a.day IS DISTINCT FROM b.day
)
SELECT rsrvid, sid, bid, day, recorded_at AS valid_from,
    lead(recorded_at) OVER (PARTITION BY rsrvid ORDER BY recorded_at) AS valid_to
FROM starts
"""
