WITH s AS (SELECT grp, count(*) / sum(count(*)) OVER () AS share FROM train_devices GROUP BY grp)
SELECT t.device_id,
       coalesce((SELECT share FROM s WHERE grp = 'F-24'), 0) AS f_24,
       coalesce((SELECT share FROM s WHERE grp = 'F25-29'), 0) AS f25_29,
       coalesce((SELECT share FROM s WHERE grp = 'F30-35'), 0) AS f30_35,
       coalesce((SELECT share FROM s WHERE grp = 'F36-44'), 0) AS f36_44,
       coalesce((SELECT share FROM s WHERE grp = 'F45+'), 0) AS f45_up,
       coalesce((SELECT share FROM s WHERE grp = 'M-24'), 0) AS m_24,
       coalesce((SELECT share FROM s WHERE grp = 'M25-29'), 0) AS m25_29,
       coalesce((SELECT share FROM s WHERE grp = 'M30-35'), 0) AS m30_35,
       coalesce((SELECT share FROM s WHERE grp = 'M36-44'), 0) AS m36_44,
       coalesce((SELECT share FROM s WHERE grp = 'M45+'), 0) AS m45_up
FROM submission_template t
