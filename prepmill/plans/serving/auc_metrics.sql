WITH model AS (
    SELECT features, bias[y] - bias[n] AS bias, [weights[y][i] - weights[n][i] FOR i IN range(1, len(features) + 1)] AS w
    FROM (SELECT *, list_position(classes, 'Y') AS y, list_position(classes, 'N') AS n FROM model_store)
    WHERE name = 'air_linear'
), terms AS (
    SELECT centralair, bias, [(cells ->> features[i])::DOUBLE * w[i] FOR i IN range(1, len(w) + 1)] AS terms
    FROM (SELECT centralair, to_json(d) AS cells FROM dwellings d WHERE centralair IN ('Y', 'N')), model
), counts AS (
    SELECT bias + list_sum(terms) AS score, count(*) FILTER (centralair = 'Y') AS pos, count(*) - pos AS neg
    FROM terms WHERE list_count(terms) = len(terms) GROUP BY score
), points AS (
    SELECT *, sum(pos) OVER so_far AS hits, hits / sum(pos + neg) OVER so_far AS share
    FROM counts WINDOW so_far AS (ORDER BY score DESC)
)
SELECT sum(pos)::BIGINT AS n_positive, sum(neg)::BIGINT AS n_negative,
    sum(neg * (hits - pos / 2)) / nullif(n_positive * n_negative, 0) AS auc_roc,
    if(auc_roc IS NULL, NULL, sum(pos * (share + previous) / 2) / n_positive) AS auc_pr
FROM (SELECT *, lag(share, 1, share) OVER (ORDER BY score DESC) AS previous FROM points)
