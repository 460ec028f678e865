"""Jobs: operators bound to the tables of one folder, each a function of (spark, folder)."""
