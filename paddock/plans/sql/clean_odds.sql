-- Odds outside (1, 999] or NaN blanked; every row kept.
SELECT race_id, horse_no, horse_id,
    CASE WHEN NOT isnan(win_odds) AND win_odds > 1 AND win_odds <= 999 THEN win_odds END AS win_odds,
    CASE WHEN NOT isnan(place_odds) AND place_odds > 1 AND place_odds <= 999 THEN place_odds END AS place_odds
FROM runs
