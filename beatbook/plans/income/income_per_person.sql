SELECT zip_code, income AS income_per_person FROM personal_incomes
