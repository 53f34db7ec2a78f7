"""Account registry analysis and enrichment of games with registry data."""
