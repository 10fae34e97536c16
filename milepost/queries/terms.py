"""Common table expressions (CTEs) shared by the SQL of several queries."""

REPORTS_CTE = """
reports AS (SELECT * FROM position_reports WHERE COLUMNS(*) IS NOT NULL)"""

LINE_CELLS_CTE = """
line_cells AS (
    SELECT *, coalesce(len(cells) = 8 AND list_count(cells) = 8, false) AS is_report
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN try_cast(cell AS INT) END
            FOR cell IN string_split(line, ',')[1:8]
        ] AS cells
        FROM report_lines
    )
)"""

PARSED_REPORTS_CTE = f"""{LINE_CELLS_CTE},
reports AS (
    SELECT cells[1] AS time_s, cells[2] AS vid, cells[3] AS spd, cells[4] AS xway,
           cells[5] AS lane, cells[6] AS dir, cells[7] AS seg, cells[8] AS pos
    FROM line_cells WHERE is_report
)"""

TRACKS_CTE = """
tracks AS (
    SELECT *, lag(time_s) OVER w AS prev_time_s, lag(spd) OVER w AS prev_spd, lag(lane) OVER w AS prev_lane,
           lag(seg) OVER w AS prev_seg, lag(pos) OVER w AS prev_pos,
           coalesce(time_s::BIGINT - lag(time_s) OVER w <= 120
                    AND xway = lag(xway) OVER w AND dir = lag(dir) OVER w, false) AS linked
    FROM (SELECT * FROM reports QUALIFY report_id = max(report_id) OVER (PARTITION BY vid, time_s))
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
)"""

SIGHTINGS_CTE = """
sightings AS (
    SELECT vid, count(*) AS n_reports, min(time_s) AS time1, max(time_s) AS time2,
           max(time_s)::BIGINT - min(time_s) AS elapsed_s, max(pos)::BIGINT - min(pos) AS distance_m,
           bool_or(seg = 52) AND bool_or(seg = 56) AS crossed
    FROM reports WHERE seg BETWEEN 52 AND 56 GROUP BY vid
)"""

COUNT_ALERTS_CTE = """
count_alerts AS (
    SELECT lag(time_s, 3) OVER w AS time1, time_s AS time2, vid, xway, seg, dir, pos
    FROM (SELECT DISTINCT vid, time_s, xway, dir, seg, pos, [xway, dir, seg, pos] AS place FROM reports WHERE spd = 0)
    WINDOW w AS (PARTITION BY vid ORDER BY time_s, place)
    QUALIFY time2::BIGINT - time1 = 90
        AND place = lag(place, 1) OVER w AND place = lag(place, 2) OVER w AND place = lag(place, 3) OVER w
)"""

WINDOWED_REPORTS_CTE = """
windowed AS (SELECT *, (floor(time_s / 30)::BIGINT - unnest([0, 1, 2, 3])) * 30 AS window_start FROM reports)"""

WINDOW_ALERTS_CTE = f"""{WINDOWED_REPORTS_CTE},
window_alerts AS (
    SELECT vid, window_start, min(time_s) AS time1, max(time_s) AS time2,
           min(xway) AS xway, min(seg) AS seg, min(dir) AS dir, min(pos) AS pos
    FROM (SELECT DISTINCT window_start, time_s, vid, spd, xway, lane, dir, seg, pos FROM windowed) AS w
    GROUP BY vid, window_start
    HAVING count(*) = 4 AND bool_and(spd = 0) AND count(DISTINCT (w.xway, w.dir, w.seg, w.pos)) = 1
)"""

STOPS_CTE = """
stops AS (
    SELECT vid, xway, dir, seg, pos, min(time_s) AS time1, max(time_s) AS time2, count(*) AS n_times
    FROM (
        SELECT *, sum(begins::INT) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time_s) AS stop_no
        FROM (
            SELECT *, coalesce(time_s::BIGINT - lag(time_s) OVER w > 30, true) AS begins
            FROM (SELECT DISTINCT vid, xway, dir, seg, pos, time_s FROM reports WHERE spd = 0)
            WINDOW w AS (PARTITION BY vid, xway, dir, seg, pos ORDER BY time_s)
        )
    )
    GROUP BY vid, xway, dir, seg, pos, stop_no
),
accidents AS (SELECT * EXCLUDE (n_times) FROM stops WHERE time2::BIGINT - time1 >= 90)"""

CELLS_CTE = """
cells AS (
    SELECT xway, dir, seg, floor(time_s / 60)::INT AS minute_no, count(*) AS n_reports, sum(spd) AS spd_sum,
           count(DISTINCT vid) AS n_vehicles, count(*) FILTER (spd = 0) AS n_stationary, avg(spd) AS avg_spd
    FROM reports GROUP BY ALL
)"""

# Connected components. Requires `nodes(id)` and symmetric `edges(a, b)`.
COMPONENTS_CTE = """
reachable(id, root) AS (
    SELECT id, id FROM nodes WHERE id NOT IN (SELECT a FROM edges WHERE b < a)
    UNION
    SELECT b, root FROM reachable JOIN edges ON a = id WHERE root < b
),
components AS (SELECT id, min(root) AS component FROM reachable GROUP BY id)"""

# DuckDB's lower() maps characters one-to-one, so U+0130, whose lowercase form is two characters, is replaced first.
TOKENS_CTE = """
tokens AS (
    SELECT line_id, sent_at, (generate_subscripts(words, 1) - 1)::INT AS token_idx, unnest(words) AS word
    FROM (
        SELECT *, regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9_]+') AS words
        FROM text_lines
    )
)"""
