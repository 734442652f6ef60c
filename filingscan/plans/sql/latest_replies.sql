SELECT company, year, variable, arg_max(reply_id, (received_at, reply_id)) AS reply_id,
       arg_max(model, (received_at, reply_id)) AS model, timezone('UTC', max(received_at)) AS received_at, count(*) AS n_replies
FROM model_replies GROUP BY ALL
