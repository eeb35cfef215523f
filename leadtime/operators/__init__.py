"""DataFrame operators: filters, percentiles, aggregates, ordering and unions."""
