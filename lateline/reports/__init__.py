"""Reports on feed health and the punctuality of routes, stops and the whole network."""
