SELECT HEADLINE_FIGURES FROM reported_months
