"""DataFrame operators: rules, controls, enrichment, detection and the analyses built on them."""
