WITH RECURSIVE tree AS (
    SELECT region_id, region_level, [region_id] AS ids, [region_name] AS names FROM admin_regions WHERE region_level = 1
    UNION ALL
    SELECT child.region_id, child.region_level, list_append(ids, child.region_id), list_append(names, child.region_name)
    FROM tree JOIN admin_regions child
        ON child.parent_id = tree.region_id AND child.region_level = tree.region_level + 1 AND child.region_level <= 3
)
SELECT region_id, coalesce(names[3], names[2], names[1]) AS region_name, ids[1] AS province_id,
    names[1] AS province_name,
    coalesce(ids[2], '-1') AS city_id, coalesce(names[2], 'N/A') AS city_name,
    coalesce(ids[3], '-1') AS district_id, coalesce(names[3], 'N/A') AS district_name, region_level,
    if(list_count(names) = len(names), array_to_string(names, ''), NULL) AS full_name
FROM tree WHERE NOT EXISTS (SELECT 1 FROM tree below WHERE below.ids[-2] = tree.region_id)
