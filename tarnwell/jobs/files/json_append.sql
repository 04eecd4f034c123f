SELECT * FROM web_visits
