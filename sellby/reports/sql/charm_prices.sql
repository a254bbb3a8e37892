SELECT promotion_id, sku, org,
       round_even(coalesce(base_price, price) * (100 - discount_pct) / 100 * 100, 0) / 100 AS promo_price,
       if(round_even((promo_price - floor(promo_price)) * 100, 0) = 9, promo_price - 0.1::DOUBLE, promo_price)
           AS charm_price
FROM promotion
JOIN product_price USING (price_id)
