-- Distinct forecast requests per validation outcome, with first and last arrival.
WITH dedup AS (
    SELECT request_id, any_value(received_at) AS received_at, any_value(body) AS body
    FROM forecast_requests GROUP BY request_id
),
trimmed AS (
    SELECT request_id, received_at, trim(body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS b
    FROM dedup
),
objects AS (
    SELECT request_id, received_at, b,
           coalesce(CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' END, false) AS is_obj
    FROM trimmed
),
texts AS (
    SELECT request_id, received_at, is_obj,
           CASE WHEN is_obj THEN json_extract_string(b, '$.Store') END AS t_Store,
           CASE WHEN is_obj THEN json_extract_string(b, '$.Promo') END AS t_Promo,
           CASE WHEN is_obj THEN json_extract_string(b, '$.Promo2') END AS t_Promo2,
           CASE WHEN is_obj THEN json_extract_string(b, '$.SchoolHoliday') END AS t_SchoolHoliday,
           CASE WHEN is_obj THEN json_extract_string(b, '$.CompetitionDistance') END AS t_CompetitionDistance,
           CASE WHEN is_obj THEN json_extract_string(b, '$.year') END AS t_year,
           CASE WHEN is_obj THEN json_extract_string(b, '$.month') END AS t_month,
           CASE WHEN is_obj THEN json_extract_string(b, '$.day') END AS t_day,
           CASE WHEN is_obj THEN json_extract_string(b, '$.dayOfWeek') END AS t_dayOfWeek,
           CASE WHEN is_obj THEN json_extract_string(b, '$.lag_1') END AS t_lag_1,
           CASE WHEN is_obj THEN json_extract_string(b, '$.rolling_mean_3') END AS t_rolling_mean_3,
           CASE WHEN is_obj THEN json_extract_string(b, '$.CompetitionOpenSince') END AS t_CompetitionOpenSince,
           CASE WHEN is_obj THEN json_extract_string(b, '$.Promo2OpenSince') END AS t_Promo2OpenSince,
           CASE WHEN is_obj THEN json_extract_string(b, '$.StateHoliday') END AS t_StateHoliday,
           CASE WHEN is_obj THEN json_extract_string(b, '$.StoreType') END AS t_StoreType,
           CASE WHEN is_obj THEN json_extract_string(b, '$.Assortment') END AS t_Assortment,
           CASE WHEN is_obj THEN json_extract_string(b, '$.PromoInterval') END AS t_PromoInterval,
           CASE WHEN is_obj THEN json_extract_string(b, '$.StateHoliday_idx') END AS t_StateHoliday_idx,
           CASE WHEN is_obj THEN json_extract_string(b, '$.StoreType_idx') END AS t_StoreType_idx,
           CASE WHEN is_obj THEN json_extract_string(b, '$.Assortment_idx') END AS t_Assortment_idx,
           CASE WHEN is_obj THEN json_extract_string(b, '$.PromoInterval_idx') END AS t_PromoInterval_idx,
           CASE WHEN is_obj THEN list_contains(json_keys(b), 'StateHoliday') END AS k_StateHoliday,
           CASE WHEN is_obj THEN list_contains(json_keys(b), 'StoreType') END AS k_StoreType,
           CASE WHEN is_obj THEN list_contains(json_keys(b), 'Assortment') END AS k_Assortment,
           CASE WHEN is_obj THEN list_contains(json_keys(b), 'PromoInterval') END AS k_PromoInterval,
           CASE WHEN is_obj THEN list_contains(json_keys(b), 'StateHoliday_idx') END AS k_StateHoliday_idx,
           CASE WHEN is_obj THEN list_contains(json_keys(b), 'StoreType_idx') END AS k_StoreType_idx,
           CASE WHEN is_obj THEN list_contains(json_keys(b), 'Assortment_idx') END AS k_Assortment_idx,
           CASE WHEN is_obj THEN list_contains(json_keys(b), 'PromoInterval_idx') END AS k_PromoInterval_idx
    FROM objects
),
flags AS (
    SELECT *,
           coalesce(k_StateHoliday OR k_StoreType OR k_Assortment OR k_PromoInterval, false) AS has_raw,
           coalesce(k_StateHoliday_idx OR k_StoreType_idx OR k_Assortment_idx OR k_PromoInterval_idx, false)
               AS has_idx
    FROM texts
),
checked AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'malformed_json'
                WHEN has_raw AND has_idx THEN 'mixed_forms'
                WHEN t_Store IS NULL THEN 'missing:Store'
                WHEN t_Promo IS NULL THEN 'missing:Promo'
                WHEN t_Promo2 IS NULL THEN 'missing:Promo2'
                WHEN t_SchoolHoliday IS NULL THEN 'missing:SchoolHoliday'
                WHEN t_CompetitionDistance IS NULL THEN 'missing:CompetitionDistance'
                WHEN t_year IS NULL THEN 'missing:year'
                WHEN t_month IS NULL THEN 'missing:month'
                WHEN t_day IS NULL THEN 'missing:day'
                WHEN t_dayOfWeek IS NULL THEN 'missing:dayOfWeek'
                WHEN t_lag_1 IS NULL THEN 'missing:lag_1'
                WHEN t_rolling_mean_3 IS NULL THEN 'missing:rolling_mean_3'
                WHEN has_idx AND t_StateHoliday_idx IS NULL THEN 'missing:StateHoliday_idx'
                WHEN has_idx AND t_StoreType_idx IS NULL THEN 'missing:StoreType_idx'
                WHEN has_idx AND t_Assortment_idx IS NULL THEN 'missing:Assortment_idx'
                WHEN has_idx AND t_PromoInterval_idx IS NULL THEN 'missing:PromoInterval_idx'
                WHEN NOT has_idx AND t_StateHoliday IS NULL THEN 'missing:StateHoliday'
                WHEN NOT has_idx AND t_StoreType IS NULL THEN 'missing:StoreType'
                WHEN NOT has_idx AND t_Assortment IS NULL THEN 'missing:Assortment'
                WHEN NOT has_idx AND NOT k_PromoInterval THEN 'missing:PromoInterval'
                WHEN TRY_CAST(t_Store AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_Store AS DOUBLE)) OR isinf(TRY_CAST(t_Store AS DOUBLE)) OR TRY_CAST(t_Store AS DOUBLE) <> floor(TRY_CAST(t_Store AS DOUBLE)) THEN 'bad_value:Store'
                WHEN TRY_CAST(t_Promo AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_Promo AS DOUBLE)) OR isinf(TRY_CAST(t_Promo AS DOUBLE)) OR TRY_CAST(t_Promo AS DOUBLE) <> floor(TRY_CAST(t_Promo AS DOUBLE)) THEN 'bad_value:Promo'
                WHEN TRY_CAST(t_Promo2 AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_Promo2 AS DOUBLE)) OR isinf(TRY_CAST(t_Promo2 AS DOUBLE)) OR TRY_CAST(t_Promo2 AS DOUBLE) <> floor(TRY_CAST(t_Promo2 AS DOUBLE)) THEN 'bad_value:Promo2'
                WHEN TRY_CAST(t_SchoolHoliday AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_SchoolHoliday AS DOUBLE)) OR isinf(TRY_CAST(t_SchoolHoliday AS DOUBLE)) OR TRY_CAST(t_SchoolHoliday AS DOUBLE) <> floor(TRY_CAST(t_SchoolHoliday AS DOUBLE)) THEN 'bad_value:SchoolHoliday'
                WHEN TRY_CAST(t_CompetitionDistance AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_CompetitionDistance AS DOUBLE)) OR isinf(TRY_CAST(t_CompetitionDistance AS DOUBLE)) THEN 'bad_value:CompetitionDistance'
                WHEN TRY_CAST(t_year AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_year AS DOUBLE)) OR isinf(TRY_CAST(t_year AS DOUBLE)) OR TRY_CAST(t_year AS DOUBLE) <> floor(TRY_CAST(t_year AS DOUBLE)) THEN 'bad_value:year'
                WHEN TRY_CAST(t_month AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_month AS DOUBLE)) OR isinf(TRY_CAST(t_month AS DOUBLE)) OR TRY_CAST(t_month AS DOUBLE) <> floor(TRY_CAST(t_month AS DOUBLE)) THEN 'bad_value:month'
                WHEN TRY_CAST(t_day AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_day AS DOUBLE)) OR isinf(TRY_CAST(t_day AS DOUBLE)) OR TRY_CAST(t_day AS DOUBLE) <> floor(TRY_CAST(t_day AS DOUBLE)) THEN 'bad_value:day'
                WHEN TRY_CAST(t_dayOfWeek AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_dayOfWeek AS DOUBLE)) OR isinf(TRY_CAST(t_dayOfWeek AS DOUBLE)) OR TRY_CAST(t_dayOfWeek AS DOUBLE) <> floor(TRY_CAST(t_dayOfWeek AS DOUBLE)) THEN 'bad_value:dayOfWeek'
                WHEN TRY_CAST(t_lag_1 AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_lag_1 AS DOUBLE)) OR isinf(TRY_CAST(t_lag_1 AS DOUBLE)) THEN 'bad_value:lag_1'
                WHEN TRY_CAST(t_rolling_mean_3 AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_rolling_mean_3 AS DOUBLE)) OR isinf(TRY_CAST(t_rolling_mean_3 AS DOUBLE)) THEN 'bad_value:rolling_mean_3'
                WHEN has_idx AND (TRY_CAST(t_StateHoliday_idx AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_StateHoliday_idx AS DOUBLE)) OR isinf(TRY_CAST(t_StateHoliday_idx AS DOUBLE))) THEN 'bad_value:StateHoliday_idx'
                WHEN has_idx AND (TRY_CAST(t_StoreType_idx AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_StoreType_idx AS DOUBLE)) OR isinf(TRY_CAST(t_StoreType_idx AS DOUBLE))) THEN 'bad_value:StoreType_idx'
                WHEN has_idx AND (TRY_CAST(t_Assortment_idx AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_Assortment_idx AS DOUBLE)) OR isinf(TRY_CAST(t_Assortment_idx AS DOUBLE))) THEN 'bad_value:Assortment_idx'
                WHEN has_idx AND (TRY_CAST(t_PromoInterval_idx AS DOUBLE) IS NULL OR isnan(TRY_CAST(t_PromoInterval_idx AS DOUBLE)) OR isinf(TRY_CAST(t_PromoInterval_idx AS DOUBLE))) THEN 'bad_value:PromoInterval_idx'
           END AS error
    FROM flags
),
validated AS (
    SELECT request_id, received_at, error,
       CASE WHEN error IS NULL THEN CASE WHEN has_idx THEN 'indexed' ELSE 'raw' END END AS form,
       CASE WHEN error IS NULL THEN CAST(TRY_CAST(t_Store AS DOUBLE) AS BIGINT) END AS Store,
       CASE WHEN error IS NULL THEN TRY_CAST(t_CompetitionDistance AS DOUBLE) END AS CompetitionDistance,
       CASE WHEN error IS NULL THEN coalesce(TRY_CAST(t_CompetitionOpenSince AS DOUBLE),
                                             CASE WHEN t_CompetitionOpenSince IS NULL THEN 0.0e0 END) END
           AS CompetitionOpenSince,
       CASE WHEN error IS NULL THEN coalesce(TRY_CAST(t_Promo2OpenSince AS DOUBLE),
                                             CASE WHEN t_Promo2OpenSince IS NULL THEN 0.0e0 END) END
           AS Promo2OpenSince,
       CASE WHEN error IS NULL THEN TRY_CAST(t_lag_1 AS DOUBLE) END AS lag_1,
       CASE WHEN error IS NULL THEN TRY_CAST(t_rolling_mean_3 AS DOUBLE) END AS rolling_mean_3
FROM checked
)
SELECT coalesce(split_part(error, ':', 1), 'ok') AS error_kind,
       CASE WHEN contains(error, ':') THEN split_part(error, ':', 2) END AS field,
       count(*) AS requests, min(received_at) AS first_received, max(received_at) AS last_received
FROM validated
GROUP BY 1, 2
