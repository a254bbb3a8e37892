-- uses: promotion_calendar
SELECT * FROM promotion_calendar WHERE slot = 'afternoon'
