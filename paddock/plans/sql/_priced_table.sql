-- Every runner priced with the rule model's probability (multiplicative de-vig), plus raw columns.
WITH p AS ({{rule_features}}),
q AS (SELECT *, rule_prob AS model_prob, coalesce(1.0e0 / win_odds, 0.0e0) AS r FROM p),
m AS (SELECT *, CASE WHEN sum(r) OVER (PARTITION BY race_id) > 0 THEN r / sum(r) OVER (PARTITION BY race_id) ELSE 0.0e0 END AS fmp FROM q),
k AS (
    SELECT *,
        model_prob * win_odds - 1 AS edge_,
        CASE WHEN win_odds - 1 > 0 THEN ((win_odds - 1) * model_prob - (1 - model_prob)) / (win_odds - 1) ELSE 0.0e0 END AS kf,
        1.0e0 / greatest(field_size, 2) AS u
    FROM m
)
SELECT race_id, horse_no, horse_id, date, win_odds, model_prob,
    CASE WHEN win_odds > 1 THEN 1.0e0 / win_odds END AS implied_prob,
    fmp AS fair_market_prob,
    CASE WHEN model_prob IS NULL THEN NULL WHEN model_prob > 0 THEN 1.0e0 / model_prob ELSE 'inf'::DOUBLE END AS model_fair_odds,
    edge_ AS edge, edge_ AS ev_per_unit,
    CASE WHEN model_prob IS NULL THEN NULL WHEN win_odds IS NULL THEN 0.0e0
         ELSE least(greatest(greatest(kf, 0.0e0) * 0.25e0, 0.0e0), 0.10e0) END AS kelly_stake,
    least(greatest(100 * (
        0.55e0 * least(greatest((model_prob - u) / (1 - u + 1e-9), 0.0e0), 1.0e0)
        + 0.30e0 * exp(-abs(ln(least(greatest(model_prob / greatest(fmp, 1e-6), 1e-3), 1e3))) / 1.5e0)
        + 0.15e0 * least(greatest(horse_runs / 10, 0.2e0), 1.0e0)), 0.0e0), 100.0e0) AS confidence,
    coalesce(edge_ > 0, false) AS is_value,
    coalesce(edge_ > 0 AND edge_ < 0.05e0, false) AS thin_edge,
    coalesce(win_odds >= 15, false) AS longshot,
    coalesce(horse_runs < 4, false) AS low_history,
    coalesce(model_prob / greatest(fmp, 1e-6) > 2.5e0, false) AS model_market_divergence,
    coalesce(field_size >= 14, false) AS large_field,
    won, result, CAST(draw_raw AS BIGINT) AS draw, venue, going, distance_raw AS distance, race_class, horse_runs
FROM k
