"""DataFrame -> DataFrame operators of the weekly book ranking."""
