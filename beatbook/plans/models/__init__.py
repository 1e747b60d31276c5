"""Predictive models trained on earlier reports and evaluated on later ones."""
