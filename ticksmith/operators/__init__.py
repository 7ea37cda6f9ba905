"""DataFrame -> DataFrame operators over checked ticks, the tick table and spans."""
