SELECT CAST(hops AS INTEGER) AS hops, count(*) AS users FROM identity_current GROUP BY 1
