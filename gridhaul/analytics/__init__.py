"""Graph, spatial, approximate and predictive analyses of the network."""
