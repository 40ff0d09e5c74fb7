-- The provider's runner feed under canonical column names, values unchanged.
SELECT raceId AS race_id, horseNo AS horse_no, horseId AS horse_id, jockeyId AS jockey_id, trainerId AS trainer_id,
    draw, actualWeight AS actual_weight, declaredWeight AS declared_weight, winOdds AS win_odds,
    placeOdds AS place_odds, result, finishTime AS finish_time, received_at
FROM runner_feed
