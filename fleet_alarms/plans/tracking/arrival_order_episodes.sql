SELECT * FROM arrival_episodes
