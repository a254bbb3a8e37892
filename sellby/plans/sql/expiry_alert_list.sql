-- uses: expiry_report
SELECT alert, discount, doi, days_left, last_ship_date, amount_to_clear, org, sku, name, name_en, department,
       quantity, run_rate, shelf_life, receiving_days, outbound_days, received_date
FROM expiry_report
WHERE alert = 'Y'
