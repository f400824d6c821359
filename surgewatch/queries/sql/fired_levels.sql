-- The levels that fire in each unit's first breach. The enclosing statement supplies the events as
-- judged(unit, rule_id, time_ms, window_ms); a rule's units are judged separately.
WITH ranked AS (
    SELECT *, (time_ms // window_ms + 1) * window_ms AS visit_ms,
           row_number() OVER (PARTITION BY unit, rule_id ORDER BY time_ms) AS place
    FROM judged
), starts AS MATERIALIZED (
    SELECT unit, rule_id, place, time_ms, duration_ms, place + event_count - 1 AS last_place
    FROM ranked JOIN stored_levels USING (rule_id)
    WHERE level_no = 0
), breaches AS (
    SELECT a.unit, a.rule_id, a.place, a.time_ms AS breach_start, z.visit_ms AS opened_ms, duration_ms
    FROM starts a JOIN ranked z ON z.unit = a.unit AND z.rule_id = a.rule_id AND z.place = last_place
    WHERE z.time_ms - a.time_ms <= duration_ms
    QUALIFY row_number() OVER (PARTITION BY a.unit, a.rule_id ORDER BY a.place) = 1
), neighbours AS (
    SELECT unit, rule_id,
           coalesce(max(visit_ms - duration_ms) FILTER (visit_ms < opened_ms), 0) AS held_from_ms,
           min(visit_ms) FILTER (visit_ms > opened_ms) AS next_visit_ms
    FROM ranked JOIN breaches USING (unit, rule_id)
    GROUP BY unit, rule_id
), first_held AS (
    SELECT unit, rule_id, min(place) AS held_place
    FROM ranked JOIN neighbours USING (unit, rule_id)
    WHERE time_ms >= held_from_ms
    GROUP BY unit, rule_id
), attempts AS MATERIALIZED (
    SELECT unit, rule_id, level_no, event_count, l.duration_ms, breach_start, opened_ms, next_visit_ms, at_opening,
           if(at_opening AND level_no > 0, held_place, place) AS first_place
    FROM (SELECT *, unnest([true, false]) AS at_opening FROM breaches)
    JOIN neighbours USING (unit, rule_id)
    JOIN first_held USING (unit, rule_id)
    JOIN stored_levels l USING (rule_id)
), met AS (
    SELECT t.unit, t.rule_id, level_no, event_count::INT AS event_count, a.time_ms AS start_ms,
           z.time_ms AS end_ms, z.time_ms - a.time_ms AS span_ms, breach_start,
           if(at_opening, opened_ms, greatest(z.visit_ms, next_visit_ms)) AS detected_ms
    FROM attempts t
    JOIN ranked a ON a.unit = t.unit AND a.rule_id = t.rule_id AND a.place = first_place
    JOIN ranked z ON z.unit = t.unit AND z.rule_id = t.rule_id AND z.place = first_place + event_count - 1
    WHERE z.time_ms - a.time_ms <= duration_ms
      AND if(at_opening, z.visit_ms <= opened_ms, next_visit_ms IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY t.unit, t.rule_id, level_no ORDER BY detected_ms) = 1
)
SELECT * FROM met
QUALIFY detected_ms = min(detected_ms) OVER (PARTITION BY unit, rule_id ORDER BY level_no DESC)
