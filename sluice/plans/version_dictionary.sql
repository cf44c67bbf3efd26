-- One display name per product version code: the greatest non-NULL name.
SELECT prov, max(value) AS value FROM version_names WHERE prov IS NOT NULL GROUP BY prov
