-- Every row of the place dictionary.
SELECT City, State_short, State_full, County FROM place_names
