SELECT strftime(activity_date, '%Y-%m') AS month, channel, count(*) AS attempts,
    count(*) FILTER (outcome = 'no_answer') AS no_answer,
    count(*) FILTER (outcome = 'voicemail') AS voicemail,
    count(*) FILTER (outcome = 'wrong_number') AS wrong_number,
    count(*) FILTER (outcome = 'call_back_requested') AS call_back_requested,
    count(*) FILTER (outcome = 'dispute') AS dispute,
    count(*) FILTER (outcome = 'refused_to_pay') AS refused_to_pay,
    count(*) FILTER (outcome = 'promise_to_pay') AS promise_to_pay,
    count(*) FILTER (outcome = 'payment_made') AS payment_made,
    attempts - no_answer - voicemail - wrong_number - call_back_requested - dispute
        - refused_to_pay - promise_to_pay - payment_made AS other_outcome,
    promise_to_pay / attempts AS promise_rate
FROM clean_activities
GROUP BY month, channel
