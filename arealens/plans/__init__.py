"""Pipeline stages from raw tables to the suburb fact, and the AreaPipeline that wires them."""
