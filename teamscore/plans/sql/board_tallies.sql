-- What each paired board adds to the balances and to home's lead on boards.
SELECT *,
       greatest(open_score::BIGINT, 0) + greatest(-closed_score::BIGINT, 0) AS h_raw,
       greatest(-open_score::BIGINT, 0) + greatest(closed_score::BIGINT, 0) AS v_raw,
       (difference > 10)::INT - (difference < -10)::INT AS outcome,
       (difference = -10)::INT - (difference = 10)::INT AS taken_back
FROM {pair_rooms}
