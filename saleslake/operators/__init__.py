"""DataFrame-to-DataFrame operators: layers, marts, analyses and checks."""
