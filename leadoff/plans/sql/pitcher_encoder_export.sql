SELECT pitcher, avg(label) AS pitcher_te, (SELECT avg(label) FROM training_halves) AS global_mean
FROM training_halves
WHERE pitcher IS NOT NULL
GROUP BY pitcher
