SELECT * FROM trajectory
