SELECT posted_day, if(change_kind IN ('insert', 'update', 'delete'), change_kind, 'other') AS kind,
       count(*) AS change_count,
       count(*) FILTER (date_diff('month', day, posted_day) > 0) AS backdated_count,
       max(posted_day - day)::INT AS max_lag_days
FROM (SELECT *, make_timestamp(epoch_us(posted_at))::DATE AS posted_day FROM changes)
GROUP BY posted_day, kind
