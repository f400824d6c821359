WITH RECURSIVE links AS (
    SELECT DISTINCT a.rule_id, b.rule_id AS other_id FROM stored_mappings a JOIN stored_mappings b USING (eoi_id)
), reachable(rule_id, other_id) AS (
    SELECT * FROM links
    UNION
    SELECT r.rule_id, l.other_id FROM reachable r JOIN links l ON l.rule_id = r.other_id
), members AS (
    SELECT rule_id, min(other_id) AS group_id FROM reachable GROUP BY rule_id
), shared AS (
    SELECT group_id, eoi_id FROM stored_mappings JOIN members USING (rule_id) GROUP BY ALL HAVING count(*) > 1
)
SELECT rule_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_rules,
       (SELECT count(*) FROM shared WHERE shared.group_id = members.group_id) AS shared_sources
FROM members
