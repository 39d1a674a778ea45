WITH history AS MATERIALIZED (${diagnosis_history_backfill}),
states AS MATERIALIZED (
    SELECT position_id, cut_at, finding, list_contains(findings, finding) AS holds FROM history, house_actions
),
episodes AS (
    SELECT finding, position_id, this.cut_at <= TIMESTAMP '2024-01-28 01:00' AS is_judged,
           (SELECT date_diff('day', this.cut_at, min(later.cut_at)) FROM states later
            WHERE later.position_id = this.position_id AND later.finding = this.finding
              AND later.cut_at > this.cut_at AND NOT later.holds) AS cleared_after,
           EXISTS (
               FROM positions JOIN boards USING (board_id) JOIN tickets USING (asset_id)
               WHERE positions.position_id = this.position_id
                 AND created_at > this.cut_at AND created_at <= this.cut_at + INTERVAL 72 HOUR
           ) AS has_ticket
    FROM states this JOIN states eve USING (position_id, finding)
    WHERE this.holds AND NOT eve.holds AND eve.cut_at = this.cut_at - INTERVAL 1 DAY
)
SELECT finding, count(position_id) AS raised, count(DISTINCT position_id) AS positions,
       count(cleared_after) AS cleared, median(cleared_after) AS median_days,
       count(*) FILTER (is_judged) AS judged, count(*) FILTER (is_judged AND has_ticket) AS ticketed,
       ticketed / nullif(judged, 0) AS ticket_share
FROM house_actions LEFT JOIN episodes USING (finding) GROUP BY finding
