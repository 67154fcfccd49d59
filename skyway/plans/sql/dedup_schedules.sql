-- Distinct business content of staged schedules with its lowest row id.
SELECT min(row_id) AS row_id, count(*) AS rows
FROM schedule_staging
GROUP BY total_journey__duration,
         flight__departure__airport_code,
         flight__departure__scheduled_time_local__date_time,
         flight__departure__terminal__name,
         flight__arrival__airport_code,
         flight__arrival__scheduled_time_local__date_time,
         flight__arrival__terminal__name,
         flight__marketing_carrier__airline_id,
         flight__marketing_carrier__flight_number,
         flight__operating_carrier__airline_id,
         flight__equipment__aircraft_code,
         flight__equipment__on_board_equipment__inflight_entertainment,
         flight__details__stops__stop_quantity,
         flight__details__days_of_operation,
         flight__details__date_period__effective,
         flight__details__date_period__expiration
