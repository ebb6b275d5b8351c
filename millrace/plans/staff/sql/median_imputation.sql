SELECT row_id,
       coalesce(organizationlevel, quantile_disc(organizationlevel, 0.5) OVER ())
           AS organizationlevel_imputed,
       coalesce(vacationhours, quantile_disc(vacationhours, 0.5) OVER ()) AS vacationhours_imputed,
       coalesce(rate, quantile_disc(rate, 0.5) OVER ()) AS rate_imputed
FROM employee_extracts
