-- A finished stream leaves what one load of everything does.
-- uses: dim_restaurants_history
SELECT * FROM dim_restaurants_history
