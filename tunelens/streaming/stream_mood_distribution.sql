SELECT ${mood_label} AS mood_label, count(*) AS plays, count(*) / sum(count(*)) OVER () AS share
FROM (${decoded_messages})
GROUP BY 1
