"""Executive dashboard: KPIs, chart datasets and the analysis bundle passed to the model."""
