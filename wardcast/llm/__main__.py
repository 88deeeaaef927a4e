from wardcast.llm.cli import main

main()
