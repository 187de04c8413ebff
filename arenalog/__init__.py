"""arenalog: Spark jobs for the event logs of an online battle game, from topic
messages to Bronze, Silver and Gold tables, analytics and live views."""
