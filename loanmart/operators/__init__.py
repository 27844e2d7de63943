"""DataFrame-to-DataFrame transformations. They never read from or write to the data stores."""
