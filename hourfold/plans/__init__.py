"""Jobs over a store folder and presentation reports."""
