-- uses: dim_agent, calendar
WITH careers AS (
    SELECT department, strftime(joined_at, '%Y-%m') AS joined,
        CASE WHEN left_at IS NOT NULL THEN strftime(greatest(joined_at, left_at), '%Y-%m') END AS gone
    FROM dim_agent
    WHERE agent_id IS NOT NULL AND joined_at IS NOT NULL
), counted AS (
    SELECT department, ym, count(*) FILTER (joined = ym) AS joiners, count(*) FILTER (gone = ym) AS leavers,
        count(*) FILTER (joined <= ym) - count(*) FILTER (gone <= ym) AS headcount
    FROM (SELECT *, min(joined) OVER () AS earliest, max(coalesce(gone, joined)) OVER () AS latest FROM careers)
    JOIN calendar ON ym BETWEEN earliest AND latest
    GROUP BY department, ym
)
SELECT *, leavers / nullif(lag(headcount) OVER (PARTITION BY department ORDER BY ym), 0) AS attrition FROM counted
