"""Case closure rates and precinct rankings."""
