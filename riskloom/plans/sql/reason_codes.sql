SELECT id AS request_id, row_number() OVER (PARTITION BY id ORDER BY contribution < 0, strength)::INT AS reason_no,
    feature, contribution, direction,
    concat(
        if(feature LIKE 'ext_source_%', 'external score (source ' || feature[12:] || ')', coalesce(label, feature)),
        ' = ' || coalesce(text, if(number = 0, '0', printf(if(abs(number) >= 100, '%.0f', '%.3g'), number))),
        ' - ', direction, ' risk') AS description
FROM shapley_values
WHERE population = 'request' AND contribution <> 0 AND strength <= 3
