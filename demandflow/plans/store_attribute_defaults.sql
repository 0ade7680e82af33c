-- Store attributes with unknown competitor and promotion values filled in.
SELECT Store, StoreType, Assortment,
       coalesce(CompetitionDistance, 0.0) AS CompetitionDistance,
       coalesce(CompetitionOpenSinceMonth, 0) AS CompetitionOpenSinceMonth,
       coalesce(CompetitionOpenSinceYear, 0) AS CompetitionOpenSinceYear,
       Promo2,
       coalesce(Promo2SinceWeek, 0) AS Promo2SinceWeek,
       coalesce(Promo2SinceYear, 0) AS Promo2SinceYear,
       coalesce(PromoInterval, 'None') AS PromoInterval
FROM store_master
