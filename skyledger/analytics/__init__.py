"""Analyses of punctuality, traffic, aircraft rotations, connections and the route network."""
